"""Run a corpus operator from Parquet to Parquet: ``python -m tallymill.llm --help``.

``source`` is a table with ``doc_id`` and ``text``, or the output of another of these commands.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill import cli
from tallymill.llm.corpus import filter_kept_rows
from tallymill.llm.exact_dedup import find_exact_duplicates
from tallymill.llm.language_model import (
    train_language_model,
    with_log_probability,
    with_subwords,
)
from tallymill.llm.merge_dropout import with_piece_ids
from tallymill.llm.minmax import SimilarityConfig
from tallymill.llm.near_dedup import find_near_duplicates
from tallymill.llm.packing import (
    CAPACITY,
    assemble_sequences,
    tokenize_into_pieces,
    with_placement,
)
from tallymill.llm.pii import train_detector, with_redacted_text
from tallymill.llm.pii_examples import generate_synthetic_examples
from tallymill.llm.quality_classifier import train_quality_model, with_quality_score
from tallymill.llm.quality_rules import fit_log_ratios, with_quality_verdict
from tallymill.llm.substring_dedup import with_repeats_removed
from tallymill.llm.toxicity import learn_lexicon, with_toxicity_score
from tallymill.scratch import materialize
from tallymill.sinks.versions import VersionedDirectory, publish, get_published_path


def drop_exact_copies(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace."""
    docs = _read_parquet(spark, source)
    return _store(filter_kept_rows(docs, find_exact_duplicates(docs)), output)


def drop_near_copies(
    spark: SparkSession,
    source: str,
    output: str,
    shingle_words: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """Keep one text from each cluster of near-duplicates, based on shingle similarity."""
    docs = _read_parquet(spark, source)
    return _store(
        filter_kept_rows(
            docs,
            find_near_duplicates(docs, SimilarityConfig(shingle_words, least_percent)),
        ),
        output,
    )


def cut_repeats(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Remove passages that duplicate earlier text in the corpus."""
    return _store(with_repeats_removed(_read_parquet(spark, source)), output)


def score_quality(
    spark: SparkSession, source: str, labels: str, output: str, column: str = "quality"
) -> DataFrame:
    """Add the probability that each text is high quality, learned from one column of a labels table."""
    docs = _read_parquet(spark, source)
    return _store(
        with_quality_score(
            docs, train_quality_model(docs, _read_labels(spark, labels, column))
        ),
        output,
    )


def judge_by_rules(
    spark: SparkSession, source: str, trusted: str, output: str
) -> DataFrame:
    """Add rule-based quality metrics and a verdict, comparing each text against a trusted reference corpus."""
    docs = _read_parquet(spark, source)
    return _store(
        with_quality_verdict(docs, fit_log_ratios(_read_parquet(spark, trusted), docs)),
        output,
    )


def score_toxicity(
    spark: SparkSession, source: str, labels: str, output: str, column: str = "toxic"
) -> DataFrame:
    """Add a toxicity score and its contributing terms, learned from one column of a labels table."""
    docs = _read_parquet(spark, source)
    return _store(
        with_toxicity_score(
            docs, learn_lexicon(docs, _read_labels(spark, labels, column))
        ),
        output,
    )


def score_likelihood(
    spark: SparkSession, source: str, training: str, piece_model: str, output: str
) -> DataFrame:
    """Add each text's log10 probability under an attention model trained on another table."""
    train_df = materialize(
        with_subwords(_read_parquet(spark, training), piece_model).select(
            "doc_id", "subwords"
        )
    )
    model = train_language_model(train_df, piece_model)
    scored_df = with_log_probability(
        with_subwords(_read_parquet(spark, source), piece_model), model
    )
    return _store(scored_df.drop("subwords"), output)


def redact(
    spark: SparkSession, source: str, output: str, examples: str = ""
) -> DataFrame:
    """Replace PII with placeholders. The detector is trained on annotated examples if given, else synthetic ones."""
    detector = train_detector(
        _read_parquet(spark, examples)
        if examples
        else generate_synthetic_examples(spark)
    )
    return _store(with_redacted_text(_read_parquet(spark, source), detector), output)


def encode(
    spark: SparkSession,
    source: str,
    piece_model: str,
    output: str,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Add SentencePiece ids, skipping a fraction of the merges (BPE-dropout)."""
    return _store(
        with_piece_ids(_read_parquet(spark, source), piece_model, dropout, seed), output
    )


def pack(
    spark: SparkSession,
    source: str,
    tokenizer: str,
    output: str,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize all texts and write them as packed training sequences."""
    placed_df = with_placement(
        tokenize_into_pieces(_read_parquet(spark, source), tokenizer, capacity),
        capacity,
    )
    return _store(assemble_sequences(placed_df), output)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(
        get_published_path(spark, path)
        if VersionedDirectory(spark, path).live()
        else path
    )


def _read_labels(spark: SparkSession, path: str, column: str) -> DataFrame:
    return _read_parquet(spark, path).select("doc_id", col(column).alias("label"))


def _store(df: DataFrame, output: str) -> DataFrame:
    spark = df.sparkSession
    return (
        spark.read.schema(df.schema)
        .parquet(publish(spark, output, df.write.parquet))
        .drop("text", "ids")
    )


JOBS = (
    drop_exact_copies,
    drop_near_copies,
    cut_repeats,
    score_quality,
    judge_by_rules,
    score_toxicity,
    score_likelihood,
    redact,
    encode,
    pack,
)

if __name__ == "__main__":
    sys.exit(cli.main(jobs=JOBS))
