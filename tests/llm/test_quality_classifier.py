import random

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.quality_classifier import (
    CHUNK_BYTES,
    FILTER_BYTES,
    QualityModel,
    cut_chunks,
    fit,
    train_quality_model,
    with_quality_score,
)
from tests.comparing import assert_rows
from tests.llm.corpora import collect_by_text, labels, make_numbered_documents, prose


def _corrupt_text(draw: random.Random, words: int) -> str:
    """Generate deliberately corrupted prose as a low-quality example."""
    return prose(draw, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rng = random.Random(0)
    texts = [
        (prose if doc_id % 2 else _corrupt_text)(rng, rng.randrange(5, 300))
        for doc_id in range(80)
    ]
    label_rows = [
        *[(doc_id, doc_id % 2) for doc_id in range(80)],
        (None, 1),
        (0, None),
        (2, 1),
        (999, 0),
    ]
    return train_quality_model(
        make_numbered_documents(spark, texts),
        labels(spark, label_rows),
        most_texts=60,
        steps=150,
    )


@pytest.mark.parametrize(
    "length", [FILTER_BYTES, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 5000]
)
def test_chunks_cover_every_filter_window(length):
    text = random.Random(0).randbytes(length)
    windows = {
        tuple(chunk[start : start + FILTER_BYTES])
        for chunk in cut_chunks(text).tolist()
        for start in range(256)
    }
    assert all(
        tuple(text[start : start + FILTER_BYTES]) in windows
        for start in range(length - FILTER_BYTES + 1)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    targets = np.array([0, 1])
    shapes = {
        name: values.shape
        for name, values in fit([], np.zeros(0), 0, 0).weights.items()
    }
    model = QualityModel(
        {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    )
    texts = [rng.bytes(400), rng.bytes(300)]

    def compute_loss() -> float:
        return -np.log(np.abs(1 - targets - model.probabilities(texts))).mean()

    initial_loss = compute_loss()
    for name, gradient in model.gradients(
        np.concatenate([cut_chunks(text) for text in texts]), targets
    ).items():
        perturbation = rng.normal(size=gradient.shape) * 1e-8
        model.weights[name] += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        model.weights[name] -= perturbation


@pytest.mark.parametrize("seed", range(6))
def test_training_converges_across_seeds_with_imbalanced_classes(seed):
    rng = random.Random(seed)
    targets = (np.arange(70) % 7 > 0).astype(int)
    texts = [
        (prose if target else _corrupt_text)(rng, 100).encode() for target in targets
    ]
    trained_model = fit(
        [cut_chunks(text) for text in texts], targets, steps=100, seed=seed
    )
    assert (trained_model.probabilities(texts).round() == targets).all()


def test_long_text_score_is_not_biased_toward_prefix(model):
    rng = random.Random(1)
    texts = [
        prose(rng, 3000) + _corrupt_text(rng, 30_000),
        _corrupt_text(rng, 3000) + prose(rng, 30_000),
    ]
    mostly_corrupt_score, mostly_clean_score = model.probabilities(
        [text.encode() for text in texts]
    )
    assert mostly_corrupt_score < 0.1 and mostly_clean_score > 0.9


def test_per_class_recall_on_held_out_sample_documents(
    spark, sample_dir, sample_labels
):
    predictions = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(sample_labels, "doc_id")
        .collect()
    )
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean(
                [row.predicted == label for row in predictions if row.quality == label]
            )
            >= min_recall
        )


def test_training_labels_exclude_held_out_split(spark, sample_dir):
    training_buckets_df = (
        queries.load_training_labels(spark, sample_dir, "quality")
        .selectExpr("crc32(string(doc_id)) % 3")
        .distinct()
    )
    assert_rows(training_buckets_df, [(0,), (2,)])


def test_edge_case_rows(odd_docs, model):
    scores = collect_by_text(with_quality_score(odd_docs, model), "score")
    assert scores[None] == pytest.approx(scores[""]) and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_model_trained_on_empty_input_gives_neutral_scores(spark, no_docs, odd_docs):
    neutral_model = train_quality_model(no_docs, labels(spark, []))
    assert set(
        collect_by_text(with_quality_score(odd_docs, neutral_model), "score").values()
    ) == {0.5}
    assert_rows(with_quality_score(no_docs, neutral_model), [])
