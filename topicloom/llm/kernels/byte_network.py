"""A small byte-level convolutional network for text classification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from topicloom.kernels.arrays import run_ids, positions_in_runs
from topicloom.llm.kernels.texts import to_bytes

WINDOW = 128
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

# This byte never occurs in UTF-8.
_PADDING = 0xFF
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_STRIDE = WINDOW - _MAX_FILTER_WIDTH + 1
_BATCH_SIZE = 64


def split_into_windows(
    texts: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded byte windows, each window's text index, and its byte count excluding overlap.

    Windows overlap just enough for the widest filter to start once at every byte.
    """
    data, offsets = to_bytes(texts)
    window_counts = -(-np.diff(offsets) // _STRIDE)
    text_ids = run_ids(window_counts)
    starts = offsets[text_ids] + positions_in_runs(window_counts) * _STRIDE
    remaining = offsets[text_ids + 1] - starts
    windows = sliding_window_view(np.pad(data, (0, WINDOW)), WINDOW)[starts]
    return (
        _truncate_windows(windows, remaining),
        text_ids,
        np.minimum(remaining, _STRIDE),
    )


def _truncate_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(WINDOW) < lengths[:, None], windows, np.uint8(_PADDING))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_mask() -> np.ndarray:
    """Return a mask that zeroes weights beyond each filter's width, since all widths share one matrix."""
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )


@dataclass
class ByteNetwork:
    """A CNN with byte embeddings, filters of several widths, max pooling, ReLU and a softmax layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, num_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        mask = _filter_mask()
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.05, (mask.shape[1], num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @classmethod
    def fit(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> "ByteNetwork":
        """Train with Adam. Windows are randomly truncated so the model also learns short texts."""
        rng = np.random.default_rng(seed)
        network = cls.random(labels.max() + 1, rng)
        weights = list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(windows), size=_BATCH_SIZE)
            inputs = _truncate_windows(
                windows[batch], rng.integers(12, 2 * WINDOW, _BATCH_SIZE)
            )
            learning_rate = (
                0.02
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, m, v, grad in zip(
                weights,
                first_moments,
                second_moments,
                network.gradients(inputs, labels[batch]),
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= learning_rate * m / (np.sqrt(v) + 1e-8)
        return network

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter responses, both indexed by position and then by window."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(patches.transpose(1, 0, 2))
        responses = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, responses.reshape(_STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, _softmax(features @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), 16):
            pooled[start : start + 16] = self._convolve(windows[start : start + 16])[
                1
            ].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each weight array, in field order."""
        patches, responses = self._convolve(windows)
        max_positions = responses.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        features, grad_logits = self._classify(responses.max(axis=0))
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (features > 0)

        grad_filters = (
            np.einsum("wfp,wf->pf", patches[max_positions, rows], grad_pooled)
            * _filter_mask()
        )
        patch_bytes = windows[
            rows[:, :, None], max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        ].ravel()
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embeddings = np.stack(
            [np.bincount(patch_bytes, column, 256) for column in grad_patches.T], axis=1
        )
        return [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]
