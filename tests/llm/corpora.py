"""Small test corpora. All prose is generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ne ru sa te vo wi zu an el or us pa de".split()

VERY_LONG_TEXT = " ".join(f"w{i * i % 99_991}" for i in range(40_000))
# Null, empty, blank and very long texts, a duplicate row, an id with two texts, and null ids.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, VERY_LONG_TEXT),
    (5, "twice the same row"),
    (5, "twice the same row"),
    (6, "one id"),
    (6, "with two texts"),
    (None, "twice the same row"),
    (None, "no id at all \U0001f33f"),
]
# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "place",
    "results",
    "shared",
    "node",
    "length",
    "offset",
    "count",
    "kept",
    "score",
    "a.b",
]


def prose(draw: random.Random, words: int) -> str:
    return " ".join(
        "".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    ids, texts = zip(*rows) if rows else ([], [])
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    ids, values = zip(*rows) if rows else ([], [])
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(values, pa.int32())}
        )
    )


def collect_by_text(result_df: DataFrame, column: str) -> dict:
    """Map each text to its ``column`` value, asserting that edge-case rows and conflicting columns are preserved."""
    rows = result_df.collect()
    assert sorted(repr((row.doc_id, row.text)) for row in rows) == sorted(
        map(repr, EDGE_CASE_DOCUMENTS)
    )
    assert all(row[name] == name for row in rows for name in ("doc", "results", "a.b"))
    return {row.text: row[column] for row in rows}
