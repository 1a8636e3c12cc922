"""Column functions for parsing XML dumps with one ``<row name="text" ... />`` element per line.

``from_xml`` is not used because real dumps are not always well-formed: it rejects duplicate
attributes and unescaped ampersands, and it cannot return text with its entities still encoded.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    instr,
    left,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

# Predefined XML entities.
ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}
# Code point ranges that are valid in an XML document.
XML_CHARACTER_RANGES = (
    (0x9, 0xA),
    (0xD, 0xD),
    (0x20, 0xD7FF),
    (0xE000, 0xFFFD),
    (0x10000, 0x10FFFF),
)

# Possessive quantifiers keep matching linear and avoid stack overflows on lines with many attributes.
_ATTRIBUTE_PATTERN = r'\w++="[^"]*+"'
_ROW_PATTERN_TEMPLATE = r"\A\s*+<row(?:\s++(?:{attribute}))*+\s*+(/>)\s*+\z"


def is_row(line: Column) -> Column:
    """Return whether the line is a single complete row element."""
    return line.rlike(_ROW_PATTERN_TEMPLATE.format(attribute=_ATTRIBUTE_PATTERN))


def extract_raw_attributes(line: Column) -> Column:
    """Extract every ``name="text"`` attribute of a row element into an array, in source order."""
    return regexp_extract_all(line, lit(_ATTRIBUTE_PATTERN), 0)


class RowPattern:
    """Validates a line and extracts the requested attributes in a single pass.

    ``match`` returns an array to pass to ``matched`` and ``attribute``. Each requested attribute
    has a capture group inside the repetition, so a duplicate attribute keeps its last value. The
    ``=`` is also captured, to distinguish an empty attribute from a missing one.
    """

    def __init__(self, names: Sequence[str]):
        self._names = list(names)

    def match(self, line: Column) -> Column:
        attribute_patterns = [f'{re.escape(name)}(=)"([^"]*+)"' for name in self._names]
        pattern_with_fallback = (
            _ROW_PATTERN_TEMPLATE.format(
                attribute="|".join([*attribute_patterns, _ATTRIBUTE_PATTERN])
            )
            + r"|\A(?s:.*)"
        )
        group_refs = [
            f"${2 * index + 1}${2 * index + 2}"
            for index in range(len(attribute_patterns))
        ]
        closing_tag_ref = f"${2 * len(attribute_patterns) + 1}"
        return split(
            regexp_replace(
                line, pattern_with_fallback, '"'.join([*group_refs, closing_tag_ref])
            ),
            '"',
        )

    def matched(self, match: Column) -> Column:
        """Return whether the line was a complete row element. Attribute values are valid only if it was."""
        return match[len(self._names)].eqNullSafe("/>")

    def attribute(self, match: Column, name: str) -> Column:
        """Return the raw text of an attribute, or null if it is missing."""
        prefixed_value = match[self._names.index(name)]
        return when(prefixed_value != "", substr(prefixed_value, lit(2)))


def decode_entities(text: Column) -> Column:
    """Decode predefined entities and valid character references, leaving everything else unchanged.

    The text is split before every ampersand and each piece is decoded independently, which prevents
    double decoding: ``&amp;lt;`` becomes ``&lt;``.
    """
    decoded = array_join(transform(split(text, "(?=&)"), _decode_leading_entity), "")
    return when(text.contains("&"), decoded).otherwise(text)


def _decode_leading_entity(piece: Column) -> Column:
    entity_end = instr(piece, ";")
    entity = left(piece, entity_end)
    entity_map = map_from_arrays(lit(list(ENTITIES)), lit(list(ENTITIES.values())))
    character = coalesce(
        try_element_at(entity_map, entity), _decode_numeric_entity(entity)
    )
    return coalesce(concat(character, substr(piece, entity_end + 1)), piece)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = regexp_extract(entity, r"\A&#0*([0-9]{1,7});", 1)
    hexadecimal = regexp_extract(entity, r"\A&#x0*([0-9a-fA-F]{1,6});", 1)
    code_point = coalesce(conv(hexadecimal, 16, 10), conv(decimal, 10, 10)).cast("int")
    is_valid = array_contains(
        array(*[code_point.between(*bounds) for bounds in XML_CHARACTER_RANGES]), True
    )
    byte_order_mark = lit("0000FEFF")
    return when(
        is_valid,
        decode(
            unhex(concat(byte_order_mark, lpad(F.hex(code_point), 8, "0"))), "UTF-32"
        ),
    )
