"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output, and the table directory. All but the last
preserve their input columns, regardless of column names. Every stage processes the full text, treats null
text as empty, accepts nulls in any other column, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tallymill.llm.corpus import filter_kept_rows, get_unused_column_name
from tallymill.llm.exact_dedup import find_exact_duplicates
from tallymill.llm.near_dedup import find_near_duplicates
from tallymill.llm.packing import tokenize_into_pieces, with_placement
from tallymill.llm.pii import train_detector, with_redacted_text
from tallymill.llm.pii_examples import generate_synthetic_examples
from tallymill.llm.quality_classifier import train_quality_model, with_quality_score
from tallymill.llm.queries import (
    MIN_QUALITY_SCORE,
    WORD_TOKENIZER,
    get_tokenizer_path,
    load_training_labels,
)
from tallymill.scratch import ScratchTable
from tallymill.sources.tables import read_table, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the labelled documents in ``sf_dir``.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"),
        load_training_labels(spark, sf_dir, "quality"),
    )
    score_col = get_unused_column_name(docs, "score")
    return (
        with_quality_score(docs, model, score_col)
        .filter(col(score_col) >= MIN_QUALITY_SCORE)
        .drop(score_col)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the row with the smallest id (nulls last)."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts linked by 80% five-word shingle overlap, keeping the row with the smallest id (nulls last)."""
    return filter_kept_rows(docs, find_near_duplicates(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders in every row, including duplicates, and recompute ``n_chars`` if present."""
    redacted = with_redacted_text(
        docs, train_detector(generate_synthetic_examples(spark))
    )
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum, and position in a 2,048-token sequence."""
    chunks = tokenize_into_pieces(docs, get_tokenizer_path(WORD_TOKENIZER))
    return with_placement(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = ScratchTable(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous_checkpoint:
            previous_checkpoint.discard()
    return docs
