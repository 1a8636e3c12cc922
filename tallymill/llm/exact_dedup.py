"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id (the ``name`` column).
Adjacent ids are paired and assigned new ids in the same way, until each text has a single id. Equality is always
decided by comparing contents; hashes only select the bucket in which a block is sorted. Hash collisions therefore
cannot merge different texts, and no shuffled row is larger than a block.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    rank,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)

from tallymill.llm.corpus import document_key, text_or_empty
from tallymill.llm.words import SPACE_PATTERN
from tallymill.operators.skew import salted_join
from tallymill.scratch import ScratchTable, materialize

_BUCKETS = 1 << 20
_LEVELS = 64
# Content with more copies than this is salted across buckets, using a broadcast table of the hottest keys.
_MOST_COPIES_TOGETHER = 100
_MOST_SPREAD_CONTENTS = 10_000


def normalise_text() -> Column:
    """Collapse each run of ASCII whitespace in the text to a single space."""
    return regexp_replace(text_or_empty(), SPACE_PATTERN, " ")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Return one row per document: ``doc``, ``doc_id``, ``identity``, ``keep_id``, ``group_size`` and ``kept``.

    Documents that are equal after ``normalise_text`` share an identity, and the one with the smallest id is kept.
    Null and empty texts form one group. Duplicate rows count as one document, and a document with a null id is kept
    only if none of its duplicates has an id. Each doubling of a text's length adds one round of id assignment.
    Extra columns are ignored, and empty input returns no rows. Use ``filter_kept_rows`` to apply the result.
    """
    content_ids = materialize(assign_content_ids(docs, block_bytes))
    groups = content_ids.groupBy("identity").agg(
        F.min("doc").alias("keeper"), F.count("*").alias("group_size")
    )
    return salted_join(content_ids, materialize(groups), "identity").selectExpr(
        "doc",
        "doc.doc_id",
        "identity",
        "keeper.doc_id AS keep_id",
        "group_size",
        "doc = keeper AS kept",
    )


def assign_content_ids(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Assign each ``doc`` an integer ``identity``. Within ``docs``, identities match if and only if texts do."""
    num_blocks_sql = (
        f"greatest(1, (length(bytes) + {block_bytes - 1}) DIV {block_bytes})"
    )
    parts = (
        docs.select(
            document_key().alias("doc"), normalise_text().cast("binary").alias("bytes")
        )
        .selectExpr("*", f"explode(sequence(0, {num_blocks_sql} - 1)) AS position")
        .selectExpr(
            "doc",
            "position",
            f"{num_blocks_sql} AS parts",
            f"substring(bytes, position * {block_bytes} + 1, {block_bytes}) AS content",
        )
    )
    resolved = []
    for level in count():
        scratch = ScratchTable(
            _assign_part_ids(parts),
            spread=F.count("content"),
            open=expr("count_if(parts > 1)"),
        )
        part_ids = (
            _merge_salted_ids(scratch.rows)
            if scratch.measured["spread"]
            else scratch.rows
        )
        resolved.append(
            part_ids.filter("parts = 1").selectExpr(
                "doc", f"name * {_LEVELS} + {level} AS identity"
            )
        )
        if not scratch.measured["open"]:
            return reduce(DataFrame.union, resolved).distinct()
        parts = _pair_adjacent_ids(part_ids.filter("parts > 1"))


def _assign_part_ids(parts: DataFrame) -> DataFrame:
    """Assign each part an id from its bucket and the rank of its ``content`` within that bucket.

    A hot key with n copies is salted across sqrt(n) buckets and gets a separate id in each. Only the first row
    of each salted id keeps its content, for use by ``_merge_salted_ids``.
    """
    hashed = parts.withColumn("route", xxhash64("content"))
    hot_keys = (
        hashed.groupBy("route")
        .count()
        .filter(col("count") > _MOST_COPIES_TOGETHER)
        .orderBy(desc("count"), "route")
        .limit(_MOST_SPREAD_CONTENTS)
        .selectExpr("route", "ceil(sqrt(count)) AS ways")
    )
    bucket = expr(
        f"pmod(xxhash64(route, pmod(xxhash64(doc, position), ways)), {_BUCKETS})"
    )
    bucket_window = Window.partitionBy("bucket").orderBy("content")
    is_representative = col("ways").isNotNull() & (
        row_number().over(bucket_window) == rank().over(bucket_window)
    )
    return (
        hashed.join(broadcast(hot_keys), "route", "left")
        .withColumn("bucket", bucket)
        .select(
            "doc",
            "position",
            "parts",
            (
                dense_rank().over(bucket_window).cast("bigint") * _BUCKETS
                + col("bucket")
            ).alias("name"),
            when(is_representative, col("content")).alias("content"),
        )
    )


def _merge_salted_ids(part_ids: DataFrame) -> DataFrame:
    """Map content that was salted across several buckets to the smallest of its ids."""
    min_id = F.min("name").over(Window.partitionBy("content"))
    id_map = part_ids.filter("content IS NOT NULL").select(
        "name", min_id.alias("smallest")
    )
    return (
        part_ids.drop("content")
        .join(id_map, "name", "left")
        .withColumn("name", coalesce("smallest", "name"))
    )


def _pair_adjacent_ids(part_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the parts of the next level. A leftover final id is paired with null."""
    pair_sql = "struct(max(if(position % 2 = 0, name, NULL)), max(if(position % 2 = 1, name, NULL))) AS content"
    group_cols = expr("position DIV 2 AS position"), expr("(parts + 1) DIV 2 AS parts")
    return part_ids.groupBy("doc", *group_cols).agg(expr(pair_sql))
