"""A byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling
and a hidden layer to produce a logit. The text's probability is the sigmoid of the mean logit over its chunks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.llm.batches import (
    Columns,
    lengths_to_offsets,
    to_utf8_bytes,
    with_batch_columns,
)
from tallymill.llm.corpus import document_key, get_labelled_texts, text_or_empty
from tallymill.llm.learning import Adam, Weights, sigmoid

CHUNK_BYTES = 256
FILTER_BYTES = 8
_PADDING_ID = 256
_FEATURES, _FILTERS, _HIDDEN = 4, 32, 16
_CHUNKS_PER_BATCH = 16
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT_AND_STEP = 32, 2
_INITIAL_LEARNING_RATE = 0.01
# Slope for negative inputs. With a plain ReLU, a few large updates can leave every hidden unit permanently dead.
_LEAKY_RELU_SLOPE = 0.1


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        chunked_texts = [cut_chunks(text) for text in texts]
        chunks = np.concatenate(chunked_texts)
        chunk_counts = np.array([len(text_chunks) for text_chunks in chunked_texts])
        logits = self._head(self.peaks(chunks))[-1].astype(np.float64)
        return sigmoid(
            np.add.reduceat(logits, lengths_to_offsets(chunk_counts)[:-1])
            / chunk_counts
        )

    def peaks(self, chunks: np.ndarray) -> np.ndarray:
        """Return the max-pooled activation of every filter for each chunk."""
        batches = [
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        ]
        return np.concatenate(
            [self._convolve(batch)[1].max(axis=2).T for batch in batches]
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss. Each text must have the same number of consecutive ``chunks``."""
        weights = self.weights
        chunks_per_text = len(chunks) // len(labels)
        patches, activations = self._convolve(chunks)
        pooled, hidden, logits = self._head(activations.max(axis=2).T)

        errors = sigmoid(logits.reshape(-1, chunks_per_text).mean(axis=1)) - labels
        logit_grad = np.repeat(errors / len(chunks), chunks_per_text).astype(
            logits.dtype
        )
        hidden_grad = np.outer(logit_grad, weights["output"]) * np.where(
            hidden > 0, 1, _LEAKY_RELU_SLOPE
        )
        pooled_grad = hidden_grad @ weights["hidden"].T

        # Max pooling propagates the gradient only to each filter's argmax patch.
        argmax_indexes = np.arange(len(chunks))[:, None], activations.argmax(axis=2).T
        argmax_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            argmax_indexes
        ].ravel()
        byte_grads = (pooled_grad[:, :, None] * weights["filters"]).reshape(
            -1, _FEATURES
        )
        return {
            "embeddings": np.stack(
                [
                    np.bincount(argmax_bytes, grad, _PADDING_ID + 1)
                    for grad in byte_grads.T
                ],
                1,
            ),
            "filters": np.einsum("cf,cfp->fp", pooled_grad, patches[argmax_indexes]),
            "filter_bias": pooled_grad.sum(axis=0),
            "hidden": pooled.T @ hidden_grad,
            "hidden_bias": hidden_grad.sum(axis=0),
            "output": logit_grad @ hidden,
            "output_bias": logit_grad.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return patches indexed by (chunk, position) and activations indexed by (filter, chunk, position)."""
        embedded = (
            self.weights["embeddings"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        patches = sliding_window_view(embedded, FILTER_BYTES * _FEATURES, axis=1)[
            :, ::_FEATURES
        ]
        activations = (
            self.weights["filters"]
            @ np.ascontiguousarray(patches).reshape(-1, patches.shape[2]).T
        )
        return patches, activations.reshape(_FILTERS, len(chunks), -1)

    def _head(
        self, max_activations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pooled = max_activations + self.weights["filter_bias"]
        pre_activations = pooled @ self.weights["hidden"] + self.weights["hidden_bias"]
        hidden = np.maximum(pre_activations, _LEAKY_RELU_SLOPE * pre_activations)
        return (
            pooled,
            hidden,
            hidden @ self.weights["output"] + self.weights["output_bias"],
        )


def cut_chunks(text: bytes) -> np.ndarray:
    """Split a text into one row per chunk. Chunks overlap so filters cover every position; the last is end-aligned."""
    padded = np.full(max(len(text), CHUNK_BYTES), _PADDING_ID, np.int16)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    last_start = len(padded) - CHUNK_BYTES
    return sliding_window_view(padded, CHUNK_BYTES)[
        [*range(0, last_start, CHUNK_BYTES - FILTER_BYTES), last_start]
    ]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    most_texts: int = 6000,
    max_chunks_per_text: int = 8,
    steps: int = 1200,
    seed: int = 0,
) -> QualityModel:
    """Train the classifier on the ``docs`` whose ``doc_id`` has a ``label`` (1 for good, 0 for bad) in ``labels``.

    Training uses up to ``most_texts`` texts, sampled by hash, and up to ``max_chunks_per_text`` evenly spaced
    chunks from each. Null and conflicting labels are ignored. If either class is missing, the model predicts
    the smoothed positive rate for every text, which is 0.5 when there are no labels.
    """

    def sample_chunks(texts: pa.Array) -> Columns:
        chunked_texts = map(cut_chunks, to_utf8_bytes(texts))
        return [
            [
                chunks[:: -(-len(chunks) // max_chunks_per_text)].tobytes()
                for chunks in chunked_texts
            ]
        ]

    chunked_df = with_batch_columns(
        get_labelled_texts(docs, labels, most_texts),
        [col("text")],
        "chunks binary",
        sample_chunks,
    )
    sample_rows = (
        chunked_df.select(document_key().alias("doc"), "label", "chunks")
        .orderBy("doc")
        .take(most_texts)
    )
    sampled_chunks = [
        np.frombuffer(row.chunks, np.int16).reshape(-1, CHUNK_BYTES)
        for row in sample_rows
    ]
    return fit(
        sampled_chunks, np.array([row.label for row in sample_rows]), steps, seed
    )


def fit(
    chunked_texts: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> QualityModel:
    """Fit the model with Adam on random chunks of random texts, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    num_positive = labels.sum()
    initial_weights = {
        "embeddings": rng.normal(0, 0.5, (_PADDING_ID + 1, _FEATURES)),
        "filters": rng.normal(0, 0.15, (_FILTERS, FILTER_BYTES * _FEATURES)),
        "filter_bias": np.zeros(_FILTERS),
        "hidden": rng.normal(0, 0.15, (_FILTERS, _HIDDEN)),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.log([(num_positive + 1) / (len(labels) - num_positive + 1)]),
    }
    model = QualityModel(
        {name: values.astype(np.float32) for name, values in initial_weights.items()}
    )
    if not 0 < num_positive < len(labels):
        return model

    chunks = np.concatenate(chunked_texts)
    offsets = lengths_to_offsets([len(text) for text in chunked_texts])
    optimizer = Adam(model.weights)
    # Max-pooled activations are all large and positive. Centre them so the hidden layer starts from their differences.
    model.weights["filter_bias"] -= model.peaks(
        rng.choice(chunks, _TEXTS_PER_STEP)
    ).mean(axis=0)
    for step in range(steps):
        text_indexes = rng.integers(len(chunked_texts), size=_TEXTS_PER_STEP)
        chunk_text_indexes = np.repeat(text_indexes, _CHUNKS_PER_TEXT_AND_STEP)
        batch = chunks[
            rng.integers(offsets[chunk_text_indexes], offsets[chunk_text_indexes + 1])
        ]
        optimizer.step(
            model.gradients(batch, labels[text_indexes]),
            _INITIAL_LEARNING_RATE * (1 - step / steps),
        )
    return model


def with_quality_score(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the predicted probability that each row's text is good quality.

    Texts are never truncated. A null or empty text is scored as one chunk of padding. Rows are scored
    independently, regardless of id. Other columns are preserved, and empty input returns no rows.
    """
    return with_batch_columns(
        docs,
        [text_or_empty()],
        f"{output_col} double",
        lambda texts: [model.probabilities(to_utf8_bytes(texts))],
    )
