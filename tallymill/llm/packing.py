"""Pack tokenized documents into as few training sequences as possible, without splitting those that fit.

The plan is computed from the histogram of piece lengths (``packing_plan``). Pieces of the same length are then
numbered, and each piece's number determines its slot in the plan.
"""

import math
import os
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from tallymill.llm.batches import Columns, pack_lists, with_batch_columns
from tallymill.llm.corpus import text_or_empty
from tallymill.llm.packing_plan import Plan, plan_sequences
from tallymill.llm.words import WordwiseEncoder
from tallymill.scratch import materialize

CAPACITY = 2048
ID_TYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start`` in the document, ``length`` and ``ids``.

    Each document is encoded with a ``tokenizers`` file and terminated with ``eos_token_id``. Only documents longer
    than ``capacity`` are split, into full pieces and a remainder. ``ids`` holds little-endian unsigned 32-bit
    integers. A null or empty text yields only the EOS token. Every row is tokenized, including duplicates and
    rows with a null id. Extra columns are ignored, and empty input returns no rows.
    """
    serialized = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()

    def encode(texts: pa.Array) -> Columns:
        return [
            [
                ids + eos_bytes
                for ids in pack_lists(_load_encoder(serialized)(texts), ID_TYPE)
            ]
        ]

    piece_bytes = capacity * ID_TYPE.itemsize
    return (
        with_batch_columns(
            docs.select("doc_id", "text"), [text_or_empty()], "ids binary", encode
        )
        .selectExpr(
            "doc_id",
            "ids",
            f"explode(sequence(0, (length(ids) - 1) DIV {piece_bytes})) AS piece",
        )
        .withColumn(
            "ids", expr(f"substring(ids, piece * {piece_bytes} + 1, {piece_bytes})")
        )
        .selectExpr(
            "doc_id",
            "int(piece) AS piece",
            f"piece * {capacity} AS start",
            f"length(ids) DIV {ID_TYPE.itemsize} AS length",
            "ids",
        )
    )


def with_placement(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset`` in that sequence. Sequences are contiguous from 0.

    Each ``length`` must be between 1 and ``capacity``. Pieces of equal length are ordered by row hash,
    so the placement does not depend on how the input is partitioned.
    """
    spark, piece = pieces.sparkSession, struct("*")
    hashed = materialize(
        pieces.drop("sequence_id", "offset").select(
            zeroifnull("length").cast("bigint").alias("length"),
            xxhash64(piece).alias("lot"),
            piece.alias("piece"),
        )
    )
    # At most `capacity` distinct lengths are valid, so one extra is enough for the planner to reject bad input.
    counts = dict(hashed.groupBy("length").count().take(capacity + 1))
    plan = plan_sequences(counts, capacity)
    slots = _create_lookup_df(
        spark,
        _expand_plan_to_slots(plan),
        "size",
        "first",
        "after",
        "sequence",
        "offset",
    )

    # Lengths can be heavily skewed, so number the n pieces of each length across sqrt(n) hash buckets.
    bucket_counts = _create_lookup_df(
        spark,
        [(length, math.isqrt(count)) for length, count in counts.items()],
        "length",
        "lanes",
    )
    bucketed = hashed.join(broadcast(bucket_counts), "length").withColumn(
        "lane", pmod("lot", "lanes")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    numbered = bucketed.join(bucket_offsets, ["length", "lane"]).withColumn(
        "number", col("before") + index_in_bucket
    )

    placed = numbered.join(
        broadcast(slots), expr("length = size AND number >= first AND number < after")
    )
    return placed.selectExpr(
        "piece.*", "sequence + number - first AS sequence_id", "`offset`"
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        placed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


@lru_cache(maxsize=1)
def _load_encoder(serialized: str) -> Callable[[pa.Array], pa.ListArray]:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(serialized)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    # If the tokenizer splits on whitespace and discards it, encoding word by word gives the same ids much faster.
    sample_text = " It's  1 2,\tor\n\nthe\v. .\fend\r\n"
    if encode([sample_text])[0] == sum(encode(sample_text.split()), []):
        return WordwiseEncoder(encode)
    return lambda texts: pa.array(
        [encode([text])[0] for text in texts.to_pylist()], pa.list_(pa.int32())
    )


def _expand_plan_to_slots(plan: Plan) -> list[tuple[int, ...]]:
    """Return the length, piece number range, first sequence id and offset of each slot in each pattern."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in plan:
        for length, offset in zip(pattern, accumulate(pattern, initial=0)):
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    assigned_counts[length] + repeats,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += repeats
        sequence_id += repeats
    return slots


def _create_lookup_df(
    spark: SparkSession, rows: list[tuple[int, ...]], *column_names: str
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
