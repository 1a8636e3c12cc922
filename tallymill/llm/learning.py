"""Numerical utilities shared by the trained models."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np

Weights = dict[str, np.ndarray]

# Start a new chunk of weights after this many elements, so that each update stays in the CPU cache.
_CHUNK_SIZE = 16_384


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place.

    ``lr_scales`` maps weight names to learning rate multipliers, which default to 1.
    """

    def __init__(
        self,
        weights: Weights,
        lr_scales: dict[str, float] | None = None,
        beta1: float = 0.9,
        beta2: float = 0.99,
    ):
        self._paces = dict.fromkeys(weights, 1.0) | (lr_scales or {})
        self._weights = weights
        self._momentum = beta1
        self._memory = beta2
        self._steps = 0
        self._orders = {
            name: "F" if np.isfortran(param) else "C" for name, param in weights.items()
        }
        self._starts = dict(
            zip(
                weights,
                accumulate((param.size for param in weights.values()), initial=0),
            )
        )
        # Store all moments contiguously, so that small adjacent weights can be updated in one operation.
        size = sum(param.size for param in weights.values())
        self._moments = np.zeros(
            (2, size), np.result_type(*{param.dtype for param in weights.values()})
        )

    def step(
        self,
        gradients: Weights,
        lr: float,
        columns: dict[str, np.ndarray] | None = None,
    ) -> None:
        """Apply one optimization step.

        Weights in ``columns`` have gradients for only the listed columns. Their other columns, and the moments of
        those columns, are left unchanged.
        """
        self._steps += 1
        columns = columns or {}
        for name in gradients.keys() & columns.keys():
            self._step_columns(name, gradients[name], lr, columns[name])
        for names, start, end in self._runs(
            {name: gradients[name] for name in gradients if name not in columns}
        ):
            flat_gradients = [
                gradients[name].ravel(self._orders[name]) for name in names
            ]
            gradient = (
                np.concatenate(flat_gradients)
                if len(flat_gradients) > 1
                else flat_gradients[0]
            )
            update = self._change(
                gradient, *self._moments[:, start:end], lr * self._paces[names[0]]
            )
            for name in names:
                param = self._weights[name]
                offset = self._starts[name] - start
                param -= update[offset : offset + param.size].reshape(
                    param.shape, order=self._orders[name]
                )

    def _step_columns(
        self, name: str, gradient: np.ndarray, lr: float, indices: np.ndarray
    ) -> None:
        param = self._weights[name]
        start = self._starts[name]
        moments = self._moments[:, start : start + param.size]
        full_m, full_v = (
            moment.reshape(param.shape, order=self._orders[name]).T
            for moment in moments
        )
        m, v, old_values = (
            matrix.take(indices, axis=0) for matrix in (full_m, full_v, param.T)
        )
        param.T[indices] = old_values - self._change(
            gradient.T, m, v, lr * self._paces[name]
        )
        full_m[indices], full_v[indices] = m, v

    def _runs(self, gradients: Weights) -> Iterator[tuple[list[str], int, int]]:
        """Group adjacent weights by learning rate scale and dtype. Yield each chunk's names and moment offsets."""
        chunk, start, end, chunk_key = [], 0, 0, None
        for name, gradient in gradients.items():
            key = self._paces[name], gradient.dtype
            if chunk and (
                self._starts[name] != end
                or key != chunk_key
                or end - start > _CHUNK_SIZE
            ):
                yield chunk, start, end
                chunk = []
            chunk.append(name)
            start = self._starts[chunk[0]]
            end = self._starts[name] + gradient.size
            chunk_key = key
        if chunk:
            yield chunk, start, end

    def _change(
        self, gradient: np.ndarray, m: np.ndarray, v: np.ndarray, lr: float
    ) -> np.ndarray:
        """Update the first and second moments in place, and return the step to subtract from the weights."""
        # The moments are stored as unnormalised decayed sums, so bias correction divides by their total weights.
        m_correction, v_correction = (
            (1 - beta**self._steps) / (1 - beta)
            for beta in (self._momentum, self._memory)
        )
        # The epsilon terms keep the moments of unused weights from decaying into slow subnormal floats.
        m *= self._momentum
        m += gradient + 1e-20
        v *= self._memory
        v += gradient * gradient + 1e-16
        return lr * v_correction**0.5 / m_correction * m / np.sqrt(v)
