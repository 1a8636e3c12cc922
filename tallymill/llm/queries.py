"""Queries that run the corpus operators with production settings on a directory's ``documents`` and ``labels`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallymill.llm.corpus import (
    document_key,
    is_held_out,
    get_labelled_texts,
    text_or_empty,
)
from tallymill.llm.exact_dedup import find_exact_duplicates, normalise_text
from tallymill.llm.language_model import (
    build_subword_measure,
    train_language_model,
    with_log_probability,
)
from tallymill.llm.merge_dropout import with_decoded_text, with_piece_ids
from tallymill.llm.minmax import SimilarityConfig
from tallymill.llm.near_dedup import find_near_duplicates
from tallymill.llm.packing import tokenize_into_pieces, with_placement
from tallymill.llm.pii import train_detector, with_personal_data
from tallymill.llm.pii_candidates import PII_KINDS
from tallymill.llm.pii_examples import generate_synthetic_examples
from tallymill.llm.quality_classifier import train_quality_model, with_quality_score
from tallymill.llm.quality_rules import fit_log_ratios, with_quality_verdict
from tallymill.llm.substring_dedup import with_repeats_removed
from tallymill.llm.toxicity import learn_lexicon, with_toxicity_score
from tallymill.llm.unigram import UnigramModel
from tallymill.scratch import materialize
from tallymill.sources.tables import read_table, table_path

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
MIN_QUALITY_SCORE = 0.5
MIN_TOXIC_SCORE = 0.7
_LABEL_FOLDS, _TEXT_FOLDS = 3, 5


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``doc_id`` and ``label_col`` (as ``label``) from the ``labels`` table, excluding the held-out third."""
    labels = spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))
    return labels.filter(~is_held_out(_LABEL_FOLDS)).select(
        "doc_id", col(label_col).alias("label")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of three-word shingles and flag the one kept per cluster."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, least_percent=85)
    ).drop("doc")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a SHA-256 digest for matching its text across corpora."""
    docs = read_table(spark, data_dir, "documents")
    digests_df = docs.select(
        document_key().alias("doc"), sha2(normalise_text(), 256).alias("text_sha256")
    ).distinct()
    return (
        find_exact_duplicates(docs)
        .join(digests_df, "doc")
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document and report the removed spans."""
    return with_repeats_removed(read_table(spark, data_dir, "documents"))


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention and unigram models, trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    held_out = is_held_out(_TEXT_FOLDS)
    unigram_model = UnigramModel(docs.filter(~held_out))
    metrics_df = unigram_model.measured(docs, build_subword_measure(tokenizer_path))
    baseline_df = materialize(unigram_model.scores(metrics_df))
    encoded_df = metrics_df.select("doc", "doc.doc_id", "subwords")
    model = train_language_model(encoded_df.filter(~held_out), tokenizer_path)
    scored_df = (
        with_log_probability(encoded_df, model).drop("subwords").dropDuplicates(["doc"])
    )
    return scored_df.join(baseline_df, "doc").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "n_subwords",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(with_toxicity_score(docs, lexicon), MIN_TOXIC_SCORE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(with_quality_score(docs, model), MIN_QUALITY_SCORE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule-based metrics and verdicts, using the training documents labelled good as the trusted corpus."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = get_labelled_texts(
        docs, load_training_labels(spark, data_dir, "quality")
    ).filter("label = 1")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts_df = with_quality_verdict(docs, fit_log_ratios(trusted_docs, docs))
    return verdicts_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "log_ratio"
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document with 10% BPE dropout and check that the ids decode back to its text."""
    tokenizer_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    decoded_df = with_decoded_text(
        with_piece_ids(read_table(spark, data_dir, "documents"), tokenizer_path),
        tokenizer_path,
    )
    return decoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (col("decoded") == text_or_empty()).alias("round_trips"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, replacing its ids with a checksum."""
    pieces_df = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return with_placement(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus per-kind counts and a digest of the validated spans."""
    pii_df = with_personal_data(
        read_table(spark, data_dir, "documents"),
        train_detector(generate_synthetic_examples(spark)),
    )
    count_cols = [
        expr(
            f"bigint(size(filter(spans, span -> span.is_proven AND span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    ]
    validated_spans = F.filter("spans", lambda span: span.is_proven)
    return pii_df.select(
        "doc_id",
        *count_cols,
        sha2(_format_spans(validated_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out(_LABEL_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` strings, sorted by ``PII_KINDS`` order and then start."""

    def to_sortable_struct(span: Column) -> Column:
        formatted = concat_ws(":", span.kind, span.start, span.end)
        return struct(
            array_position(lit(list(PII_KINDS)), span.kind),
            span.start,
            span.end,
            formatted.alias("written"),
        )

    return array_join(sort_array(transform(spans, to_sortable_struct)).written, ",")
