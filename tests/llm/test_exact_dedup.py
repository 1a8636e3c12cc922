import random
import re
from collections import Counter

from tallymill.llm import exact_dedup, queries, queries_sql
from tallymill.llm.corpus import filter_kept_rows
from tallymill.llm.exact_dedup import find_exact_duplicates, assign_content_ids
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import make_numbered_documents


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    groups_df = queries.exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups_df, sample_dir, queries_sql.EXACT_DUPLICATE_GROUPS)


def test_groups_by_content_despite_hash_bucket_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 2)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["ab", "ba", "é", " ", "\t\n"], k=rng.randrange(8)))
        for _ in range(600)
    ]
    texts += ["a third of all rows"] * 300 + [
        "abab",
        "ababab",
        "abababab",
        "a\u00a0b",
        "a b",
    ]
    normalised = [re.sub("[ \t\n]+", " ", text) for text in texts]
    group_sizes = Counter(normalised)
    expected = [
        (doc_id, normalised.index(text), group_sizes[text])
        for doc_id, text in enumerate(normalised)
    ]
    result_df = find_exact_duplicates(
        make_numbered_documents(spark, texts), block_bytes=3
    )
    assert_rows(result_df.select("doc_id", "keep_id", "group_size"), expected)


def test_content_ids_do_not_depend_on_partitioning(spark):
    docs_df = make_numbered_documents(
        spark, ["the same text"] * 150 + [f"text {i}" for i in range(30)]
    )
    assert_rows(
        assign_content_ids(docs_df.repartition(5), 8),
        map(tuple, assign_content_ids(docs_df.coalesce(1), 8).collect()),
    )


def test_heavily_duplicated_text_is_spread_across_buckets(spark):
    parts_df = spark.range(10_000).selectExpr(
        "id AS doc", "0 AS position", "1 AS parts", "X'AB' AS content"
    )
    group_sizes = [
        row["count"]
        for row in exact_dedup._assign_part_ids(parts_df)
        .groupBy("name")
        .count()
        .collect()
    ]
    assert len(group_sizes) == 100 and max(group_sizes) < 150


def test_edge_case_rows(odd_docs):
    result_df = find_exact_duplicates(odd_docs, block_bytes=100_000)
    expected = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
    ]
    expected += [
        (6, 6, 1, True),
        (6, 6, 1, True),
        (None, 5, 2, False),
        (None, None, 1, True),
    ]
    assert_rows(result_df.select("doc_id", "keep_id", "group_size", "kept"), expected)
    deduplicated_df = filter_kept_rows(odd_docs, result_df)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "doc"),
        [(doc_id, "doc") for doc_id in (1, 3, 4, 5, 6, 6, None)],
    )


def test_empty_input(no_docs):
    assert_rows(find_exact_duplicates(no_docs), [])
