"""A small byte-level convolutional network in NumPy for binary classification of strings of any length.

Each string is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling
and a hidden layer. The chunk outputs are averaged to produce the logit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tunelake.llm.arrays import enumerate_items, get_text_buffers

CHUNK_BYTES = 128
FILTER_BYTES = 6
# Larger than the filter width, so that every convolution window is fully contained in at least one chunk.
CHUNK_OVERLAP = 8

_EMBEDDING_SIZE = 8
_FILTERS = 48
_HIDDEN_UNITS = 24
_PADDING_ID = 256
_CHUNKS_PER_BATCH = 32
_BATCH_SIZE, _CHUNKS_PER_EXAMPLE = 48, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.02


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class ConvNet:
    """The network weights, about 5,600 parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ConvNet:
        """Initialize a network with random filters that predicts 0.5 for every input."""

        def init_weights(rows: int, columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (rows, columns)).astype(np.float32)

        fan_in = FILTER_BYTES * _EMBEDDING_SIZE
        return cls(
            embedding=init_weights(_PADDING_ID + 1, _EMBEDDING_SIZE, 0.5),
            filters=init_weights(fan_in, _FILTERS, fan_in**-0.5),
            # Offset the typical max-pooled activation of a randomly initialized filter.
            filter_bias=np.full(_FILTERS, -1, np.float32),
            hidden=init_weights(_FILTERS, _HIDDEN_UNITS, _FILTERS**-0.5),
            hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
            output=np.zeros(_HIDDEN_UNITS, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    @classmethod
    def fit(
        cls, examples: pa.Array, labels: np.ndarray, steps: int, seed: int = 0
    ) -> ConvNet:
        """Train on 0/1 ``labels`` with Adam. Return an untrained network if there are no examples.

        Each step samples a few chunks at random positions in each batch example to estimate the mean over all chunks.
        """
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        if not len(examples):
            return network
        data, offsets = get_text_buffers(examples)
        moments = {
            name: (np.zeros_like(weights), np.zeros_like(weights))
            for name, weights in vars(network).items()
        }
        for step in range(1, steps + 1):
            batch = rng.integers(len(examples), size=_BATCH_SIZE)
            starts, ends = offsets[batch], offsets[batch + 1]
            example_ids, _ = enumerate_items(
                np.minimum(_chunk_counts(ends - starts), _CHUNKS_PER_EXAMPLE)
            )
            max_shifts = np.maximum(ends - starts - CHUNK_BYTES, 0)
            chunks = _extract_chunks(
                data,
                starts[example_ids] + rng.integers(max_shifts[example_ids] + 1),
                ends[example_ids],
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            for name, gradient in network.gradients(
                chunks, example_ids, labels[batch]
            ).items():
                weights, (first_moment, second_moment) = (
                    getattr(network, name),
                    moments[name],
                )
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                )
                weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
        return network

    def logits(self, strings: pa.Array) -> np.ndarray:
        """Compute each string's logit over all its chunks. An empty string is treated as one chunk of padding."""
        data, offsets = get_text_buffers(strings)
        string_ids, starts = compute_chunk_starts(offsets)
        chunk_logits = np.empty(len(starts))
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            _, feature_maps = self._convolve(
                _extract_chunks(data, starts[batch], offsets[string_ids[batch] + 1])
            )
            chunk_logits[batch] = self._describe(feature_maps.max(axis=0)) @ self.output
        return (
            np.bincount(string_ids, chunk_logits) / np.bincount(string_ids)
            + self.output_bias
        )

    def gradients(
        self, chunks: np.ndarray, example_ids: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean logistic loss. ``example_ids`` maps each chunk to its example."""
        windows, feature_maps = self._convolve(chunks)
        pooled = feature_maps.max(axis=0)
        activations = self._describe(pooled)
        chunk_counts = np.bincount(example_ids)
        logits = (
            np.bincount(example_ids, activations @ self.output) / chunk_counts
            + self.output_bias
        )

        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_chunk_logits = (grad_logits / chunk_counts)[example_ids].astype(
            activations.dtype
        )
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T

        # Max pooling backpropagates only through each filter's argmax position.
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(chunks))[:, None]
        byte_ids = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            rows, max_positions
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return {
            "embedding": np.column_stack(
                [
                    np.bincount(byte_ids, grad, _PADDING_ID + 1)
                    for grad in grad_embedded.T
                ]
            ),
            "filters": np.einsum(
                "cfi,cf->if", windows[max_positions, rows], grad_pooled
            ),
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": (pooled + self.filter_bias).T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_chunk_logits @ activations,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and the feature maps, both indexed by position and then by chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        windows = np.ascontiguousarray(windows.swapaxes(0, 1))
        return windows, windows @ self.filters

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias, 0
        )


def compute_chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's string index and start offset. Chunks cover every string, the last aligned to its end."""
    lengths = np.diff(offsets)
    string_ids, positions = enumerate_items(_chunk_counts(lengths))
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    return string_ids, offsets[string_ids] + np.minimum(
        positions * (CHUNK_BYTES - CHUNK_OVERLAP), last_starts[string_ids]
    )


def _chunk_counts(lengths: np.ndarray) -> np.ndarray:
    return np.maximum(-((CHUNK_OVERLAP - lengths) // (CHUNK_BYTES - CHUNK_OVERLAP)), 1)


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < ends[:, None]
    chunks = np.full(positions.shape, _PADDING_ID)
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks
