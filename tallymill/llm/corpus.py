"""Shared definitions of a document's text, key, fold and label for the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tallymill.scratch import ScratchTable

# Assumes a few numeric columns per row: about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return the key that identifies and orders documents. The hash only disambiguates duplicate or null ids."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("has_no_id"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key, as ``doc``, and the ``text`` of each row."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc`` marked as ``kept`` in ``decisions``.

    Each task deduplicates its rows before the shuffle, so a row may have any number of duplicates.
    """
    key_col = get_unused_column_name(docs, "doc")
    row_num_col = get_unused_column_name(docs, "place")
    other_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        isnull("text"), struct(*other_cols).cast("string")
    )
    ranked = docs.withColumn(key_col, document_key()).withColumn(
        row_num_col, row_number().over(dedup_window)
    )
    kept_keys = decisions.filter("kept").select(col("doc").alias(key_col))
    # Use an inner join: Spark would push a semi join below the window and shuffle all the duplicates.
    return (
        ranked.filter(col(row_num_col) == 1)
        .join(kept_keys, key_col)
        .drop(key_col, row_num_col)
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join and broadcast it if it is small, to avoid shuffling the texts."""
    scratch = ScratchTable(keys, count=count("*"))
    return (
        broadcast(scratch.rows)
        if scratch.measured["count"] <= MAX_BROADCAST_ROWS
        else scratch.rows
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether a row is in the one fold excluded from training. Rows with a null id are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 1, lit(False))


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_ids: int | None = None
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``label`` of the rows labelled 0 or 1 in ``labels``.

    Ids with conflicting labels are dropped. If ``max_ids`` is set, at most that many ids are sampled by hash.
    """
    valid = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    if max_ids is not None:
        valid = (
            valid.join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"))
            .limit(max_ids)
        )
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast_if_small(valid), "doc_id"
    )
