import random
import shutil

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallymill.scratch import materialize
from tests.comparing import assert_rows


def _stage_results(spark, docs, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    spark.read.parquet(f"{sample_dir}/documents.parquet").limit(0).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    shutil.copy(f"{sample_dir}/labels.parquet", data_dir)
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(
    spark, sample_dir, sample_texts, sample_labels
):
    high_quality_texts = [
        sample_texts[doc_id]
        for (doc_id,) in sorted(
            sample_labels.filter("quality = 1").select("doc_id").collect()
        )
    ]
    rng = random.Random(0)
    words = max(high_quality_texts, key=len).split()
    clean, other = (" ".join(rng.choices(words, k=300)) for _ in range(2))
    # The corrupted text and the email address are synthetic.
    texts = [
        clean,
        clean.replace(" ", "### "),
        clean.replace(" ", "\n", 3),
        f"{clean} too",
        f"{other} a@example.com",
    ]
    docs = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    docs = docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("bigint")}
    )

    results = _stage_results(spark, docs, sample_dir)
    remaining_ids = [
        sorted(row.doc_id for row in result.collect()) for result in results
    ]
    assert remaining_ids == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4], [0, 4]]
    assert_rows(
        results[3].select("text", "n_chars"),
        [(text, len(text)) for text in (clean, f"{other} [EMAIL]")],
    )
    assert results[4].select("sequence_id").distinct().count() == 1


def test_edge_case_rows(spark, odd_docs, empty_dir):
    *_, redacted_df, packed_df = _stage_results(spark, odd_docs, empty_dir)
    assert_rows(
        redacted_df.select("doc_id", "score"),
        [(doc_id, "score") for doc_id in (1, 3, 4, 5, 6, 6, None)],
    )
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"), zip([1, 3, 4, 5, 6, 6, None])
    )


def test_empty_input(spark, empty_dir):
    packed_df = corpus_pipeline.run(spark, empty_dir)
    assert packed_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
