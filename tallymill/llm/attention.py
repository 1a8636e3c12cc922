"""A single-layer causal self-attention network in NumPy, with backpropagation.

Each position attends to itself and the previous ``context - 1`` positions, with a learned relative position bias.
Only the blocks of the attention matrix along that band are computed. The output is a class-factored softmax (Goodman,
2001): given the context, the network predicts the next subword's class, and the subword within that class.

Activations have one row per position.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided, sliding_window_view

from tallymill.llm.batches import lengths_to_offsets
from tallymill.llm.learning import Weights

PADDING_ID = -1
# Attention starts broad and sharpens slowly. If it saturates on one position early, the others get no gradient.
LEARNING_RATE_SCALES = {"query": 0.2, "key": 0.2}
_MAX_ABS_LOGIT = 60
_BLOCK_SIZE = 16
# BLAS multiplies up to this many rows without copying. A larger matrix would be copied first.
_PANEL_ROWS = 384
# The float32 value 2 ** n, reinterpreted as an integer, is (n + _EXPONENT_BIAS) * _EXPONENT_UNIT.
_EXPONENT_BIAS, _EXPONENT_UNIT = 127, 1 << 23
# Number of random initial embeddings. Rarer subwords all start from the last one and diverge only through training.
_RANDOM_STARTS = 2048


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. By default each subword has its own embedding; with fewer ``embeddings``, rare ones share one.

    ``classes`` only controls how the softmax is factored: each subword always has its own output weights.
    """

    width: int = 32
    context: int = 64
    window: int = 512
    classes: int = 64
    embeddings: int | None = None

    def __post_init__(self):
        if not (0 < self.context <= self.window and self.classes >= 2):
            raise ValueError(
                f"a window must hold its context, and there must be two classes: {self}"
            )


class Windows:
    """Sliding windows over concatenated texts, padded so that attention never crosses a text boundary.

    Each window starts with the previous window's last inputs as context. Their targets are masked, so every
    subword is a target exactly once. ``boundary_id`` is each text's first input and last target.
    """

    def __init__(
        self,
        sequences: Sequence[np.ndarray],
        boundary_id: int,
        architecture: Architecture,
    ):
        self._overlap = architecture.context - 1
        self._starts = lengths_to_offsets(
            [len(ids) + 1 + self._overlap for ids in sequences]
        )
        stride = architecture.window - self._overlap
        padded = np.full(
            (2, self._overlap + math.ceil(self._starts[-1] / stride) * stride),
            PADDING_ID,
            np.int32,
        )
        inputs, targets = padded[:, self._overlap :]
        for start, ids in zip(self._starts.tolist(), sequences):
            end = start + len(ids)
            inputs[start] = targets[end] = boundary_id
            inputs[start + 1 : end + 1] = targets[start:end] = ids
        self._inputs, self._targets = sliding_window_view(
            padded, architecture.window, axis=1
        )[:, ::stride]

    def __len__(self) -> int:
        return len(self._inputs)

    def batches(
        self, batch_size: int, order: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield inputs and targets for ``batch_size`` windows at a time, one window per row."""
        order = np.arange(len(self)) if order is None else order
        for start in range(0, len(order), batch_size):
            indices = order[start : start + batch_size]
            targets = self._targets[indices].astype(np.intp)
            targets[:, : self._overlap] = PADDING_ID
            yield self._inputs[indices], targets

    def sums_by_text(self, batches: Iterable[np.ndarray]) -> np.ndarray:
        """Sum per-target values for each text. ``batches`` must cover all windows in order."""
        values = np.concatenate([batch[:, self._overlap :] for batch in batches])
        return np.add.reduceat(values.ravel(), self._starts[:-1], dtype=np.float64)


class _Activations(NamedTuple):
    """Forward-pass activations. Each block's source embeddings are rows in ``sources`` and columns in ``keys``.

    The last feature of each key is a constant 1, except that padding keys are all zeros.
    ``queries`` are scaled by ``_EXPONENT_UNIT``, and ``attention`` is stored in banded form.
    """

    embedded: np.ndarray
    queries: np.ndarray
    sources: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    attention_sums: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray


class _SoftmaxTerms(NamedTuple):
    """Per-position unnormalized probabilities (``odds``), flat target index (``wanted``) and normalizer (``sums``)."""

    odds: np.ndarray
    wanted: np.ndarray
    sums: np.ndarray

    def log10_chances(self) -> np.ndarray:
        return np.log10(self.odds.take(self.wanted) / self.sums)


class Network:
    """Model weights, with embedding indices, classes and initial biases derived from subword training counts.

    Word-initial and continuation subwords have separate classes. Frequent subwords are assigned to smaller
    classes, so that most predictions are cheap.

    Zero-count members of a class are initialized identically and are never a target, so they get identical updates.
    These unseen subwords (counted in ``_twins``) are computed once, sharing the last row of their class.
    """

    def __init__(
        self,
        architecture: Architecture,
        counts: np.ndarray,
        is_word_start: np.ndarray,
        seed: int = 0,
    ):
        self.architecture = architecture
        freqs = counts + 100 / len(counts)
        frequency_order = np.argsort(-freqs, kind="stable")
        num_embeddings = architecture.embeddings or len(counts)
        self._embedding_rows = np.minimum(
            np.argsort(frequency_order), num_embeddings - 1
        )

        bins = np.zeros(len(freqs), int)
        for is_start in (False, True):
            members = frequency_order[is_word_start[frequency_order] == is_start]
            sqrt_freq = np.sqrt(freqs[members])
            bins[members] = (
                (np.cumsum(sqrt_freq) - sqrt_freq) / sqrt_freq.sum() + is_start
            ) * (architecture.classes // 2)
        self._classes = np.unique(bins, return_inverse=True)[1].astype(
            np.min_scalar_type(architecture.classes)
        )
        class_freqs = np.bincount(self._classes, freqs)

        rng = np.random.default_rng(seed)
        width = architecture.width
        initial_embeddings = rng.normal(
            0, 0.3, (width, min(num_embeddings, _RANDOM_STARTS))
        )
        initial_weights = {
            "embeddings": initial_embeddings.take(
                np.arange(num_embeddings), axis=1, mode="clip"
            ),
            "query": np.zeros((width, width)),
            "key": rng.normal(0, width**-0.5, (width, width)),
            "value": rng.normal(0, width**-0.5, (width, width)),
            "distance_bias": -np.log2(np.arange(architecture.context, 0, -1))[:, None],
            "output": rng.normal(0, 0.1, (len(class_freqs), width)),
            "output_bias": np.log2(class_freqs / freqs.sum())[:, None],
        }
        self._places = np.zeros(len(freqs), int)
        self._twins = np.ones(len(freqs), np.float32)
        self._class_rows = np.ones(len(class_freqs), int)
        self._class_twins = np.ones(len(class_freqs), np.float32)
        for class_id, class_freq in enumerate(class_freqs):
            members = np.flatnonzero(self._classes == class_id)
            unseen = members[counts[members] == 0]
            distinct = np.append(members[counts[members] != 0], unseen[:1])
            self._places[distinct] = np.arange(len(distinct))
            self._places[unseen], self._twins[unseen] = len(distinct) - 1, len(unseen)
            self._class_rows[class_id], self._class_twins[class_id] = len(
                distinct
            ), max(len(unseen), 1)
            if len(members) > 1:
                biases = np.log2(freqs[distinct] / class_freq)
                initial_weights[f"members_{class_id}"] = np.column_stack(
                    [np.zeros((len(distinct), width)), biases]
                )
        self._store(initial_weights)

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def load(self, flat_weights: np.ndarray) -> None:
        parts = np.split(
            flat_weights, np.cumsum([part.size for part in self.weights.values()])
        )
        self._store(
            {
                name: part.reshape(old.shape)
                for (name, old), part in zip(self.weights.items(), parts)
            }
        )

    def log10_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log10 probability given the inputs up to its position, or 0 for padding."""
        positions, target_ids = self._by_class(targets)
        features = _append_column(
            self._forward(_flatten_and_pad(inputs)).hidden.take(positions, axis=0), 1
        )
        class_logp = self._class_choices(features, target_ids).log10_chances()
        member_logp = self._member_choices(features, target_ids)[0].log10_chances()
        scores = np.zeros(targets.shape, features.dtype)
        scores.put(
            positions,
            class_logp
            + member_logp
            - np.log10(self._twins.take(target_ids), dtype=features.dtype),
        )
        return scores

    def used_embeddings(self, inputs: np.ndarray) -> np.ndarray:
        """Return the indices of the embeddings a batch uses. Only these have a gradient."""
        is_used = np.zeros(self.weights["embeddings"].shape[1], bool)
        is_used[self._embedding_rows.take(inputs)] = True
        return np.flatnonzero(is_used)

    def gradients(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        used_indices: np.ndarray | None = None,
    ) -> Weights:
        """Compute gradients of the mean cross-entropy in bits, for all embeddings or only ``used_indices``.

        Member weights of classes with no target have no gradient and are omitted. The row shared by unseen
        subwords holds the gradient for a single one of them.
        """
        weights = self.weights
        width = self.architecture.width
        inputs = _flatten_and_pad(inputs, self._reach())
        (
            embedded,
            queries,
            sources,
            keys,
            attention,
            attention_sums,
            attended,
            hidden,
        ) = self._forward(inputs)
        output_grads, hidden_grad = self._output_gradients(hidden, targets)
        value_grad = _sum_outer_products(hidden_grad, attended)

        attended_grad = _matmul_by_panel(hidden_grad, weights["value"], hidden)
        attended_grad /= attention_sums
        sums_grad = _append_column(attended_grad, -np.vecdot(attended_grad, attended))
        embedded_grad = hidden_grad
        embedded_grad += _sum_by_source(attention, attended_grad)

        # This gradient's ln 2 factor is applied later, to the smaller arrays derived from it.
        score_grad = _compute_banded_scores(sums_grad, keys)
        score_grad *= attention
        distance_bias_grad = (
            np.ones(len(inputs), hidden.dtype) @ score_grad * math.log(2)
        )
        query_grad = (_view_band_as_blocks(score_grad) @ sources).reshape(-1, width)
        key_grad = _sum_by_source(score_grad, queries)
        key_grad *= math.log(2) / _EXPONENT_UNIT
        embedded_grad += key_grad
        embedded_grad += _matmul_by_panel(
            query_grad, self._query_key() * math.log(2), key_grad
        )
        query_key_grad = _sum_outer_products(query_grad, embedded) * (
            math.log(2) * width**-0.5
        )
        embedded_grad[inputs == PADDING_ID] = 0

        row_indices = self._embedding_rows.take(inputs)
        num_rows = weights["embeddings"].shape[1]
        if used_indices is not None:
            index_map = np.zeros(num_rows, np.intp)
            index_map[used_indices] = np.arange(len(used_indices))
            row_indices = index_map.take(row_indices)
            num_rows = len(used_indices)
        return {
            "embeddings": _scatter_add_rows(embedded_grad, row_indices, num_rows).T,
            "query": weights["key"] @ query_key_grad,
            "key": weights["query"] @ query_key_grad.T,
            "value": value_grad,
            "distance_bias": distance_bias_grad[self._context_columns(), None],
            **output_grads,
        }

    def _store(self, weights: Weights) -> None:
        """Store ``weights`` as float32, with each embedding contiguous in memory."""
        self.weights: Weights = {
            name: values.astype(np.float32, "F" if name == "embeddings" else "C")
            for name, values in weights.items()
        }

    def _forward(self, inputs: np.ndarray) -> _Activations:
        """Run the forward pass over concatenated windows.

        Only overlap positions can attend to the previous window, and they have no targets.
        """
        weights = self.weights
        width = self.architecture.width
        lookback = self._reach()
        inputs = np.concatenate([np.full(lookback, PADDING_ID), inputs])
        padded = weights["embeddings"].T.take(self._embedding_rows.take(inputs), 0)
        is_padding = inputs == PADDING_ID
        padded[is_padding] = 0
        key_matrix = np.empty((width + 1, len(inputs)), padded.dtype)
        key_matrix[:width], key_matrix[width] = padded.T, ~is_padding
        embedded = padded[lookback:]
        sources = _view_overlapping_blocks(padded, lookback)
        keys = _view_overlapping_blocks(key_matrix.T, lookback).mT

        queries = np.empty((len(embedded), width + 1), embedded.dtype)
        _matmul_by_panel(
            embedded, self._query_key().T * _EXPONENT_UNIT, queries[:, :width]
        )
        queries[:, width] = _EXPONENT_BIAS * _EXPONENT_UNIT
        distance_weights = np.zeros(
            (_BLOCK_SIZE, lookback + _BLOCK_SIZE + 1), embedded.dtype
        )
        distance_weights[:, self._context_columns()] = np.exp2(
            weights["distance_bias"].T
        )
        attention = _compute_banded_scores(queries, keys)
        _exponentiate(attention.reshape(-1))
        np.multiply(
            _split_into_blocks(attention),
            distance_weights,
            out=_split_into_blocks(attention),
        )

        sums = (_view_band_as_blocks(attention) @ keys[:, width, :, None]).reshape(
            -1, 1
        ) + is_padding[lookback:, None]
        attended = (_view_band_as_blocks(attention) @ sources).reshape(-1, width)
        attended /= sums
        hidden = _matmul_by_panel(attended, weights["value"].T)
        hidden += embedded
        return _Activations(
            embedded,
            queries[:, :width],
            sources,
            keys,
            attention,
            sums,
            attended,
            hidden,
        )

    def _output_gradients(
        self, hidden: np.ndarray, targets: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients for the output layers and for each position's hidden state."""
        positions, target_ids = self._by_class(targets)
        features = _append_column(hidden.take(positions, axis=0), 1)
        scale = 1 / max(len(positions), 1)
        grads = {}
        logit_grad, target_indices, sums = self._class_choices(features, target_ids)
        logit_grad *= (scale / sums)[:, None]
        logit_grad.reshape(-1)[target_indices] -= scale
        grads["output"], grads["output_bias"] = np.hsplit(
            _sum_outer_products(features, logit_grad).T, [-1]
        )
        # The extra row stays zero and is used for positions without a target.
        feature_grad = np.zeros(
            (len(positions) + 1, self.architecture.width), hidden.dtype
        )
        _matmul_by_panel(logit_grad, self.weights["output"], feature_grad[:-1])

        (logit_grad, target_indices, sums), layers = self._member_choices(
            features, target_ids
        )
        logit_grad *= (scale / sums).repeat(
            self._class_rows.take(self._classes.take(target_ids))
        )
        logit_grad[target_indices] -= scale
        member_grad = np.zeros(features.shape, features.dtype)
        for name, target_slice, layer_logit_grad, num_unseen in layers:
            layer_logit_grad.dot(self.weights[name], member_grad[target_slice])
            grads[name] = layer_logit_grad.T.dot(features[target_slice])
            if num_unseen > 1:
                grads[name][-1] /= num_unseen
        feature_grad[:-1] += member_grad[:, :-1]
        index_map = np.full(len(hidden), len(positions))
        index_map[positions] = np.arange(len(positions))
        return grads, feature_grad.take(index_map, axis=0)

    def _by_class(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of the non-padding targets, sorted by class."""
        positions = np.flatnonzero(targets != PADDING_ID)
        positions = positions[
            np.argsort(self._classes.take(targets.take(positions)), kind="stable")
        ]
        return positions, targets.take(positions)

    def _class_choices(
        self, features: np.ndarray, targets: np.ndarray
    ) -> _SoftmaxTerms:
        """Compute the softmax terms over classes, with one row per target."""
        exp_logits = _logits_to_odds(
            _matmul_by_panel(
                features,
                np.vstack([self.weights["output"].T, self.weights["output_bias"].T]),
            )
        )
        target_indices = np.arange(
            0, exp_logits.size, exp_logits.shape[1]
        ) + self._classes.take(targets)
        return _SoftmaxTerms(
            exp_logits,
            target_indices,
            exp_logits @ np.ones(exp_logits.shape[1], exp_logits.dtype),
        )

    def _member_choices(
        self, features: np.ndarray, targets: np.ndarray
    ) -> tuple[_SoftmaxTerms, list[tuple]]:
        """Compute the concatenated within-class softmax terms. ``targets`` must be sorted by class.

        Also returns each active layer's name, target slice, view into ``odds`` and unseen subword count (at least 1).
        """
        classes = self._classes.take(targets)
        offsets = lengths_to_offsets(self._class_rows.take(classes))
        bounds = lengths_to_offsets(np.bincount(classes))
        logits = np.zeros(offsets[-1], features.dtype)
        layers = []
        spans = zip(
            pairwise(bounds.tolist()),
            pairwise(offsets[bounds].tolist()),
            self._class_twins.tolist(),
        )
        for class_id, ((start, end), (logit_start, logit_end), num_unseen) in enumerate(
            spans
        ):
            if start < end and (name := f"members_{class_id}") in self.weights:
                layer_logits = logits[logit_start:logit_end].reshape(end - start, -1)
                features[start:end].dot(self.weights[name].T, layer_logits)
                layers.append((name, slice(start, end), layer_logits, num_unseen))
        exp_logits = _logits_to_odds(logits)
        exp_logits[offsets[1:] - 1] *= self._class_twins.take(classes)
        return (
            _SoftmaxTerms(
                exp_logits,
                offsets[:-1] + self._places.take(targets),
                np.add.reduceat(exp_logits, offsets[:-1]),
            ),
            layers,
        )

    def _query_key(self) -> np.ndarray:
        """Fuse the query and key projections so that the embeddings can be used directly as keys."""
        return (
            self.weights["key"].T
            @ self.weights["query"]
            * self.architecture.width**-0.5
        )

    def _reach(self) -> int:
        """Return the number of source positions preceding a block: ``context - 1``, rounded up to whole blocks."""
        return math.ceil((self.architecture.context - 1) / _BLOCK_SIZE) * _BLOCK_SIZE

    def _context_columns(self) -> slice:
        """Return the band columns within the attention context, most distant source first."""
        return slice(self._reach() + 1 - self.architecture.context, self._reach() + 1)


def _logits_to_odds(logits: np.ndarray) -> np.ndarray:
    """Convert base-2 logits to unnormalized probabilities in place."""
    return np.exp2(logits.clip(-_MAX_ABS_LOGIT, _MAX_ABS_LOGIT, out=logits), out=logits)


def _exponentiate(bits: np.ndarray) -> None:
    """Exponentiate base-2 logits in place. They must already be biased and scaled like float32 exponent bits.

    For float32, each logit is written directly into the exponent bits (Schraudolph, 1999). This approximation is
    linear between integer powers of two and at most 6% too high. The results are normalized by their own sum, so
    the model still defines an exact probability distribution.
    """
    bits.clip(
        *[
            (_EXPONENT_BIAS + logit) * _EXPONENT_UNIT
            for logit in (-_MAX_ABS_LOGIT, _MAX_ABS_LOGIT)
        ],
        out=bits,
    )
    if bits.dtype == np.float32:
        np.copyto(bits.view(np.int32), bits, casting="unsafe")
    else:
        np.exp2(bits / _EXPONENT_UNIT - _EXPONENT_BIAS, out=bits)


def _compute_banded_scores(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Compute the dot products of each position's row with its block's keys, with one column per distance.

    A band row is one element longer than a block row, so each row starts one source later than the previous one.
    """
    band = np.empty((len(rows), keys.shape[2] + 1), rows.dtype)
    _split_into_blocks(band)[:, -1, -_BLOCK_SIZE:] = 0
    np.matmul(_split_into_blocks(rows), keys, out=_view_band_as_blocks(band))
    return band


def _view_band_as_blocks(band: np.ndarray) -> np.ndarray:
    """Return a view of ``band`` indexed by (block, position, source)."""
    return band.reshape(len(band) // _BLOCK_SIZE, -1)[:, :-_BLOCK_SIZE].reshape(
        -1, _BLOCK_SIZE, band.shape[1] - 1
    )


def _sum_by_source(band: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each source, sum the ``rows`` that attend to it, weighted by ``band``. Trailing padding gets 0."""
    span, itemsize = band.shape[1] - 1, band.itemsize
    blocks = _view_overlapping_blocks(rows, span - _BLOCK_SIZE)
    sums = np.empty(rows.shape, rows.dtype)
    strides = _BLOCK_SIZE * band.strides[0], itemsize, span * itemsize
    by_source = as_strided(
        band[0, span - _BLOCK_SIZE :],
        (len(blocks), _BLOCK_SIZE, span),
        strides,
        writeable=False,
    )
    np.matmul(by_source, blocks, out=_split_into_blocks(sums)[: len(blocks)])
    _split_into_blocks(sums)[len(blocks) :] = 0
    return sums


def _scatter_add_rows(
    values: np.ndarray, indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Scatter-add ``values`` into rows ``indices`` of a new matrix, using a complex view to add two at a time."""
    packed = (
        values
        if values.shape[1] % 2
        else values.view(np.result_type(values, np.complex64))
    )
    sums = np.zeros((num_rows, packed.shape[1]), packed.dtype)
    np.add.at(
        sums.reshape(-1),
        np.arange(sums.size).reshape(sums.shape).take(indices, axis=0).ravel(),
        packed.ravel(),
    )
    return sums.view(values.dtype)


def _append_column(matrix: np.ndarray, column: np.ndarray | float) -> np.ndarray:
    augmented = np.empty((len(matrix), matrix.shape[1] + 1), matrix.dtype)
    augmented[:, :-1], augmented[:, -1] = matrix, column
    return augmented


def _matmul_by_panel(
    left: np.ndarray, right: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``left @ right`` one row panel at a time."""
    right = np.ascontiguousarray(right)
    out = np.empty((len(left), right.shape[1]), left.dtype) if out is None else out
    for panel in _get_panel_slices(left):
        np.matmul(left[panel], right, out[panel])
    return out


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` one row panel at a time."""
    return sum(left[panel].T @ right[panel] for panel in _get_panel_slices(left))


def _get_panel_slices(matrix: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _PANEL_ROWS)
        for start in range(0, max(len(matrix), 1), _PANEL_ROWS)
    ]


def _view_overlapping_blocks(activations: np.ndarray, overlap: int) -> np.ndarray:
    """Return a view of each block together with the next ``overlap`` rows."""
    shape = (
        (len(activations) - overlap) // _BLOCK_SIZE,
        _BLOCK_SIZE + overlap,
        activations.shape[1],
    )
    return as_strided(
        activations,
        shape,
        (_BLOCK_SIZE * activations.strides[0], *activations.strides),
        writeable=False,
    )


def _flatten_and_pad(windows: np.ndarray, extra_padding: int = 0) -> np.ndarray:
    """Flatten ``windows`` and pad to a multiple of the block size, plus ``extra_padding`` positions."""
    return np.concatenate(
        [
            windows.ravel(),
            np.full(-windows.size % _BLOCK_SIZE + extra_padding, PADDING_ID),
        ]
    )


def _split_into_blocks(activations: np.ndarray) -> np.ndarray:
    return activations.reshape(-1, _BLOCK_SIZE, activations.shape[1])
