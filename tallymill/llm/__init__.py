"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``, and processes texts without truncation.

* ``with_...`` operators add columns to each row, so duplicate rows and rows with a null id get no special
  handling. Extra columns pass through, unless an output column of the same name replaces them.
* All other operators return one row per *document* and ignore extra columns. Rows with the same id and text
  count as one document. Documents are ordered by id (nulls last), then by a hash of the text.

Null text is treated as empty, and an empty input produces an empty result with the usual schema.
"""
