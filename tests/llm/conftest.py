import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymill.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_DOCUMENTS).select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def piece_model() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def sample_labels(spark, sample_dir) -> DataFrame:
    return spark.read.parquet(f"{sample_dir}/labels.parquet")
