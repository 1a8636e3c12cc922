import math
import random
import zlib
from collections import Counter
from copy import deepcopy
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import queries
from tallymill.llm.attention import (
    LEARNING_RATE_SCALES,
    PADDING_ID,
    Architecture,
    Network,
    Windows,
)
from tallymill.llm.language_model import (
    LanguageModel,
    train_language_model,
    with_log_probability,
    with_subwords,
)
from tallymill.llm.learning import Adam
from tallymill.llm.unigram import compute_unigram_scores
from tallymill.scratch import materialize
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_TEXT,
    collect_by_text,
    make_numbered_documents,
)

TINY_ARCHITECTURE = Architecture(width=4, context=3, window=7, classes=4, embeddings=9)
VOCABULARY, BOUNDARY = 12, 0


@pytest.fixture
def network() -> Network:
    rng = np.random.default_rng(0)
    network = Network(
        TINY_ARCHITECTURE,
        rng.integers(1, 50, VOCABULARY),
        np.arange(VOCABULARY) % 2 == 0,
    )
    network.weights = {
        name: rng.normal(size=values.shape) for name, values in network.weights.items()
    }
    return network


def _make_batch(
    texts: list[list[int]], window: int = TINY_ARCHITECTURE.window
) -> tuple[np.ndarray, np.ndarray]:
    (batch,) = Windows(
        [np.array(text, int) for text in texts],
        BOUNDARY,
        replace(TINY_ARCHITECTURE, window=window),
    ).batches(999)
    return batch


def _score_text(
    network: Network, text: list[int], window: int = TINY_ARCHITECTURE.window
) -> np.ndarray:
    """Return log10 probabilities for a text's subwords and end token when it is batched after another text."""
    inputs, targets = _make_batch([[5, 5], text], window)
    return network.log10_probabilities(inputs, targets)[targets != PADDING_ID][3:]


def _reference_unigram_scores(
    texts: list[str | None], train_texts: list[str | None]
) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    frequencies = [[counts.get(token, 0) for token in tokenize(text)] for text in texts]
    return [
        (
            len(n),
            sum(map(bool, n)),
            counts.total(),
            sum(math.log10((c + 0.5) / total) for c in n),
        )
        for n in frequencies
    ]


def test_each_subword_and_end_token_is_a_target_exactly_once():
    texts = [list(range(1, length + 1)) for length in (0, 1, 4, 5, 6, 10, 11)]
    _, targets = _make_batch(texts)
    assert targets[targets != PADDING_ID].tolist() == [
        target for text in texts for target in (*text, BOUNDARY)
    ]
    windows = Windows(
        [np.array(text, int) for text in texts], BOUNDARY, TINY_ARCHITECTURE
    )
    assert windows.sums_by_text(
        batch.clip(0) for _, batch in windows.batches(2)
    ).tolist() == list(map(sum, texts))


def test_banded_attention_matches_full_attention_with_causal_mask(network):
    text = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 11, 8]
    weights = network.weights
    embedded = weights["embeddings"].T[network._embedding_rows[[BOUNDARY, *text]]]
    queries, keys, values = (
        embedded @ weights[name].T for name in ("query", "key", "value")
    )
    distances = np.subtract.outer(*[np.arange(len(embedded))] * 2)
    bias = weights["distance_bias"][::-1, 0].take(distances, mode="clip")
    attention = 2 ** (queries @ keys.T / 2 + bias) * (
        (distances >= 0) & (distances < TINY_ARCHITECTURE.context)
    )
    hidden = embedded + attention / attention.sum(axis=1, keepdims=True) @ values
    exp_class_logits = 2 ** (hidden @ weights["output"].T + weights["output_bias"].T)

    targets = [*text, BOUNDARY]
    probs = exp_class_logits[
        range(len(targets)), network._classes[targets]
    ] / exp_class_logits.sum(axis=1)
    for position, target in enumerate(targets):
        exp_member_logits = 2 ** (
            weights[f"members_{network._classes[target]}"] @ [*hidden[position], 1]
        )
        probs[position] *= (
            exp_member_logits[network._places[target]] / exp_member_logits.sum()
        )
    for window in (3, 7, 50):
        assert _score_text(network, text, window) == pytest.approx(np.log10(probs))


def test_next_subword_probabilities_sum_to_one(network):
    assert sum(
        10 ** _score_text(network, [3, 1, 4, next_id])[3]
        for next_id in range(VOCABULARY)
    ) == pytest.approx(1)


def test_float32_probabilities_sum_to_one_and_approximate_float64(network):
    network.weights = {name: values / 2 for name, values in network.weights.items()}
    batch = _make_batch([[3, 1, 4, 1, 5, 9, 2, 6]])
    scores = network.log10_probabilities(*batch)
    gradients = network.gradients(*batch)
    network.load(network.flat_weights())
    assert sum(
        10 ** _score_text(network, [3, 1, 4, next_id])[3]
        for next_id in range(VOCABULARY)
    ) == pytest.approx(1, abs=1e-5)
    assert network.log10_probabilities(*batch) == pytest.approx(scores, abs=0.03)
    for name, gradient in network.gradients(*batch).items():
        assert np.linalg.norm(gradient - gradients[name]) < 0.1 * np.linalg.norm(
            gradients[name]
        )


def test_gradients_match_finite_differences(network):
    inputs, targets = _make_batch([[3, 1, 4, 1, 5, 9, 2, 6], [], [11, 10]])

    def compute_loss() -> float:
        return (
            -network.log10_probabilities(inputs, targets).sum()
            / math.log10(2)
            / (targets != PADDING_ID).sum()
        )

    base_loss = compute_loss()
    for name, gradient in network.gradients(inputs, targets).items():
        for index in np.ndindex(gradient.shape):
            network.weights[name][index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            network.weights[name][index] -= 1e-6


def test_rare_subwords_are_distinguishable_as_context():
    network = Network(
        Architecture(), np.arange(32_000, 0, -1), np.arange(32_000) % 2 == 0
    )
    ((inputs, targets),) = Windows(
        np.array([[5000, 1], [30_000, 2]]), BOUNDARY, Architecture()
    ).batches(1)
    optimizer = Adam(network.weights)
    for _ in range(100):
        optimizer.step(network.gradients(inputs, targets), 0.02)
    probs = 10 ** network.log10_probabilities(inputs, targets)
    assert probs[np.isin(targets, [1, 2])].min() > 0.9


@pytest.mark.parametrize("gap", [0, 50])
def test_context_disambiguates_subwords_in_same_class(gap):
    network = Network(
        Architecture(), np.arange(32_000, 0, -1), np.arange(32_000) % 2 == 0
    )
    target_ids = [20_000, 20_002]
    texts = np.array(
        [
            [context_id, *[9] * gap, target_id]
            for context_id, target_id in zip([1, 2], target_ids)
        ]
    )
    ((inputs, targets),) = Windows(texts, BOUNDARY, Architecture()).batches(999)
    optimizer = Adam(network.weights, LEARNING_RATE_SCALES)
    for _ in range(300):
        optimizer.step(network.gradients(inputs, targets), 0.02)
    probs = 10 ** network.log10_probabilities(inputs, targets)
    assert (
        len(set(network._classes[target_ids])) == 1
        and probs[np.isin(targets, target_ids)].min() > 0.9
    )


def test_long_context_has_correct_receptive_field_and_gradients():
    rng = np.random.default_rng(0)
    architecture = replace(TINY_ARCHITECTURE, context=64, window=100, embeddings=None)
    network = Network(
        architecture, rng.integers(1, 50, VOCABULARY), np.arange(VOCABULARY) % 2 == 0
    )
    network.weights = {
        name: rng.normal(size=values.shape) / 2
        for name, values in network.weights.items()
    }
    text = rng.integers(2, VOCABULARY, 200)

    def compute_losses(ids: np.ndarray) -> np.ndarray:
        ((inputs, targets),) = Windows([ids], BOUNDARY, architecture).batches(999)
        return -network.log10_probabilities(inputs, targets)[
            targets != PADDING_ID
        ] / math.log10(2)

    base_losses = compute_losses(text)
    perturbed_losses = compute_losses(np.where(np.arange(200) == 90, 1, text))
    assert np.flatnonzero(abs(perturbed_losses - base_losses) > 1e-12).tolist() == list(
        range(90, 91 + architecture.context)
    )
    for name, gradient in network.gradients(
        *next(Windows([text], BOUNDARY, architecture).batches(999))
    ).items():
        direction = rng.normal(size=gradient.shape)
        network.weights[name] += 1e-7 * direction
        assert (compute_losses(text) - base_losses).mean() / 1e-7 == pytest.approx(
            (gradient * direction).sum(), abs=1e-5
        )
        network.weights[name] -= 1e-7 * direction


def test_sparse_embedding_updates_match_dense_updates(network):
    batch = _make_batch([[3, 1, 4, 1]])
    sparse_network = deepcopy(network)
    used_indices = sparse_network.used_embeddings(batch[0])
    dense_optimizer = Adam(network.weights)
    sparse_optimizer = Adam(sparse_network.weights)
    for _ in range(3):
        dense_optimizer.step(network.gradients(*batch), 0.1)
        sparse_optimizer.step(
            sparse_network.gradients(*batch, used_indices),
            0.1,
            {"embeddings": used_indices},
        )
    assert len(
        used_indices
    ) < TINY_ARCHITECTURE.embeddings and sparse_network.flat_weights() == pytest.approx(
        network.flat_weights()
    )


def test_unseen_subwords_do_not_increase_gradient_size():
    def count_updated_weights(vocab_size: int) -> int:
        network = Network(
            Architecture(),
            (np.arange(vocab_size) < 500) * 10**6,
            np.arange(vocab_size) % 2 == 0,
        )
        ((inputs, targets),) = Windows(
            [np.arange(500)], BOUNDARY, Architecture()
        ).batches(999)
        gradients = network.gradients(inputs, targets, network.used_embeddings(inputs))
        return sum(gradient.size for gradient in gradients.values())

    assert count_updated_weights(32_000) == count_updated_weights(1000)


@pytest.mark.parametrize("count", [1, 1000])
def test_unseen_subwords_score_as_if_trained_individually(count):
    batch = _make_batch([[3, 1, 4, 1, 5, 2, 5, 3], [2, 4]])
    counts = (np.arange(40) < 6) * count

    def train_and_predict(counts: np.ndarray) -> list[float]:
        network = Network(
            replace(TINY_ARCHITECTURE, classes=8), counts, np.arange(40) % 2 == 0
        )
        network.weights = {
            name: values.astype(float) for name, values in network.weights.items()
        }
        optimizer = Adam(network.weights, LEARNING_RATE_SCALES)
        for _ in range(20):
            optimizer.step(network.gradients(*batch), 0.02)
        return [
            10 ** _score_text(network, [3, 30, 4, next_id])[3] for next_id in range(40)
        ]

    assert train_and_predict(counts) == pytest.approx(
        train_and_predict(counts + 1e-30)
    ) and sum(train_and_predict(counts)) == pytest.approx(1)


@pytest.mark.parametrize(("width", "context"), [(3, 1), (5, 17), (4, 18)])
def test_gradients_are_correct_when_text_fills_window(width, context):
    rng = np.random.default_rng(0)
    architecture = Architecture(width, context, window=48, classes=16)
    network = Network(
        architecture, rng.integers(1, 50, VOCABULARY), np.arange(VOCABULARY) % 2 == 0
    )
    network.weights = {
        name: rng.normal(size=values.shape) / 2
        for name, values in network.weights.items()
    }
    inputs, targets = next(
        Windows(
            [rng.integers(1, VOCABULARY, 49 - context)], BOUNDARY, architecture
        ).batches(1)
    )
    base_log_probs = network.log10_probabilities(inputs, targets)
    for name, gradient in network.gradients(inputs, targets).items():
        direction = rng.normal(size=gradient.shape)
        network.weights[name] += 1e-7 * direction
        loss_delta = (base_log_probs - network.log10_probabilities(inputs, targets))[
            targets != PADDING_ID
        ].mean() / math.log10(2)
        assert loss_delta / 1e-7 == pytest.approx(
            (gradient * direction).sum(), abs=1e-5
        )
        network.weights[name] -= 1e-7 * direction


def test_shared_optimizer_matches_per_parameter_optimizers():
    rng = np.random.default_rng(0)
    shapes = {"a": (3, 2), "b": (4,), "c": (200, 100), "d": (2, 5), "e": (3,)}
    weights = {name: rng.normal(size=shape).T for name, shape in shapes.items()}
    lr_scales = {"e": 0.5}
    reference_weights = deepcopy(weights)
    shared_optimizer = Adam(weights, lr_scales)
    optimizers = {
        name: Adam({name: reference_weights[name]}, lr_scales)
        for name in reference_weights
    }
    for names in ("abcde", "acde", "eb", "abcde"):
        gradients = {name: rng.normal(size=weights[name].shape) for name in names}
        shared_optimizer.step(gradients, 0.1)
        for name, optimizer in optimizers.items():
            optimizer.step({name: gradients[name]} if name in names else {}, 0.1)
    assert all(
        np.array_equal(weights[name], reference_weights[name]) for name in shapes
    )


def test_scores_do_not_depend_on_window_size(network):
    texts = [
        np.random.default_rng(0).integers(1, VOCABULARY, length)
        for length in (0, 9000, 5)
    ]
    scores = LanguageModel(network, BOUNDARY, 0).scores(
        pa.array([ids.astype("<u2").tobytes() for ids in texts])
    )
    assert scores == pytest.approx(
        [_score_text(network, ids, 50).sum() for ids in texts]
    )


def test_multi_round_training_learns_dependency_that_requires_attention(
    spark, piece_model
):
    rng = random.Random(0)
    colors = "red blue green black".split()

    def make_text(target_fn) -> str:
        return " ".join(
            f"{color} is very {target_fn(color)} ."
            for color in rng.choices(colors, k=200)
        )

    texts = [make_text(lambda color: color) for _ in range(1200)] + [
        make_text(lambda _: rng.choice(colors))
    ]
    encoded_df = materialize(
        with_subwords(make_numbered_documents(spark, texts), piece_model)
    )
    model = train_language_model(
        encoded_df.filter("doc_id < 1199"), piece_model, shard_subwords=500_000
    )
    assert model.trained_subwords == 1199 * 1001
    patterned_row, random_row = sorted(
        with_log_probability(encoded_df.filter("doc_id >= 1199"), model).collect()
    )
    assert (
        patterned_row.score > -1.5 * 200 * math.log10(len(colors))
        and random_row.score < 2 * patterned_row.score
    )


def test_sample_corpus_has_exact_counts_and_low_quality_docs_score_lower(
    spark, sample_dir, sample_texts, sample_labels
):
    scores_df = materialize(queries.language_model_scores(spark, sample_dir))
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in sample_texts
    }
    expected = _reference_unigram_scores(
        [*sample_texts.values()],
        [text for doc_id, text in sample_texts.items() if not held_out[doc_id]],
    )
    assert_rows(
        scores_df.drop("score", "n_subwords"),
        [(*split, *row) for split, row in zip(held_out.items(), expected)],
    )

    labeled_rows = scores_df.filter("held_out").join(sample_labels, "doc_id").collect()
    low_quality, high_quality = (
        [row.score / row.n_subwords for row in labeled_rows if row.quality == label]
        for label in (0, 1)
    )
    # Low-quality text is padded with predictable subwords such as "%%%", so it scores higher per subword but lower per word.
    assert (
        np.median(low_quality) > np.median(high_quality)
        and -2.5 < np.median(high_quality) < -1
    )
    low_quality, high_quality = (
        [row.score / row.n_tokens for row in labeled_rows if row.quality == label]
        for label in (0, 1)
    )
    assert np.median(low_quality) < np.median(high_quality)


@pytest.mark.parametrize("common_words", [0, 3])
def test_edge_case_unigram_scores_do_not_depend_on_broadcast_vocabulary(
    odd_docs, common_words
):
    train_texts = [text for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id in (1, 4, 5)]
    scores_df = compute_unigram_scores(
        odd_docs, odd_docs.filter("doc_id IN (1, 4, 5)"), common_words=common_words
    )
    assert_rows(
        scores_df.drop("doc"),
        _reference_unigram_scores(
            [text for _, text in set(EDGE_CASE_DOCUMENTS)], train_texts
        ),
    )


def test_edge_case_rows(odd_docs, piece_model):
    encoded_df = with_subwords(odd_docs, piece_model)
    scores = collect_by_text(
        with_log_probability(encoded_df, train_language_model(encoded_df, piece_model)),
        "score",
    )
    assert scores[None] == pytest.approx(scores[""]) == scores[" \t\n"]
    assert -math.inf < scores[VERY_LONG_TEXT] < -40_000 and max(scores.values()) < 0


def test_model_trained_on_empty_input_can_score_documents(spark, no_docs, piece_model):
    model = train_language_model(with_subwords(no_docs, piece_model), piece_model)
    assert_rows(with_log_probability(with_subwords(no_docs, piece_model), model), [])
    single_word_df = make_numbered_documents(spark, ["word"])
    assert (
        -10
        < with_log_probability(with_subwords(single_word_df, piece_model), model)
        .first()
        .score
        < -8
    )
    assert_rows(
        compute_unigram_scores(single_word_df, no_docs).drop("doc"), [(2, 0, 0, 0.0)]
    )
