"""A byte-level convolutional text classifier in NumPy.

The network consists of byte embeddings, a 1D convolution, global max pooling and a logistic output.
Text is processed in chunks that overlap by the filter width minus one, so every position is covered
and memory usage is independent of text length.

Convolution filters cannot detect repeated substrings. To expose repetition, a byte uses a second
embedding when the n-gram ending at that byte also occurs within a short lookback window.
"""

from collections.abc import Iterator, Sequence

import numpy as np

_EMBEDDING_SIZE = 8
_FILTERS = 24
_FILTER_WIDTH = 7
_CHUNK_BYTES = 4096
_REPEAT_BYTES, _REPEAT_REACH = 8, 32
_REPEATED, _EDGE = 256, 512
_BATCH_TEXTS = 16
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.02


class ByteNetwork:
    """Binary text classifier that predicts the probability of label 1, or 0.5 before fitting."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)
        fan_in = _FILTER_WIDTH * _EMBEDDING_SIZE
        self.embeddings = self._random.normal(
            0, 0.1, (_EDGE + 1, _EMBEDDING_SIZE)
        ).astype("f4")
        self.filters = self._random.normal(
            0, fan_in**-0.5, (_FILTERS, fan_in)
        ).astype("f4")
        self.offsets = np.full(_FILTERS, -0.3, "f4")
        self.weights = np.zeros(_FILTERS, "f4")
        self.bias = np.zeros(1, "f4")

    def probability(self, text: bytes) -> float:
        return self._output(self._strongest(text)[0])

    def fit(
        self, texts: Sequence[bytes], labels: Sequence[int], steps: int
    ) -> "ByteNetwork":
        """Minimize log loss with AdamW, sampling a mini-batch of untruncated texts at each step."""
        parameters = (
            self.embeddings,
            self.filters,
            self.offsets,
            self.weights,
            self.bias,
        )
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        for step in range(1, steps + 1 if texts else 1):
            batch = self._random.choice(
                len(texts), min(_BATCH_TEXTS, len(texts)), replace=False
            )
            batch_grads = zip(
                *(self.gradients(texts[index], labels[index]) for index in batch)
            )
            lr = _LEARNING_RATE * (1 - (step - 1) / steps)
            for param, exp_avg, exp_avg_sq, grads in zip(
                parameters, exp_avgs, exp_avg_sqs, batch_grads
            ):
                grad = sum(grads) / len(batch)
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                update = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
                )
                param -= lr * (update + _WEIGHT_DECAY * param)
        return self

    def gradients(self, text: bytes, label: int) -> tuple[np.ndarray, ...]:
        """Compute the gradient of one text's log loss with respect to each parameter."""
        pooled, windows = self._strongest(text)
        error = self._output(pooled) - label
        grad_offsets = error * self.weights * (1 - pooled**2)
        grad_conv = grad_offsets[:, None]
        grad_embeddings = np.zeros_like(self.embeddings)
        np.add.at(
            grad_embeddings,
            windows,
            (grad_conv * self.filters).reshape(*windows.shape, -1),
        )
        grad_filters = grad_conv * self.embeddings[windows].reshape(_FILTERS, -1)
        return (
            grad_embeddings,
            grad_filters,
            grad_offsets,
            error * pooled,
            np.array([error]),
        )

    def _output(self, pooled: np.ndarray) -> float:
        return float(1 + np.tanh(float(pooled @ self.weights + self.bias[0]) / 2)) / 2

    def _strongest(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled activation and the symbol window that produced it."""
        pooled = np.full(_FILTERS, -np.inf, "f4")
        windows = np.zeros((_FILTERS, _FILTER_WIDTH), np.intp)
        for symbols in _iter_symbol_chunks(text):
            embedded = self.embeddings.take(symbols, axis=0)
            # The embeddings are contiguous in memory, so the sliding windows are a strided view.
            shape = (len(symbols) - _FILTER_WIDTH + 1, self.filters.shape[1])
            inputs = np.ndarray(
                shape, embedded.dtype, embedded, strides=embedded.strides
            )
            conv_outputs = self.filters @ inputs.copy().T
            max_indices = conv_outputs.argmax(axis=1)
            max_values = conv_outputs[np.arange(_FILTERS), max_indices]
            is_new_max = max_values > pooled
            pooled[is_new_max] = max_values[is_new_max]
            windows[is_new_max] = symbols[
                max_indices[is_new_max, None] + np.arange(_FILTER_WIDTH)
            ]
        return np.tanh(pooled + self.offsets), windows


def _iter_symbol_chunks(text: bytes) -> Iterator[np.ndarray]:
    """Yield embedding indices for overlapping chunks of a text padded with `_EDGE` at both ends."""
    overlap = _FILTER_WIDTH - 1
    lookback = _REPEAT_REACH + _REPEAT_BYTES - 1
    for start in range(-overlap, len(text), _CHUNK_BYTES):
        offset = max(start, 0)
        end = min(start + _CHUNK_BYTES, len(text)) + overlap
        size = min(end, len(text)) - offset
        buffer = text[max(offset - lookback, 0) : offset + size].rjust(
            lookback + size, b"\xff"
        )
        # Row r of `lagged` holds the 8-byte n-gram ending at each byte of the chunk, shifted back
        # by _REPEAT_REACH - r positions.
        ngrams = np.ndarray(
            (_REPEAT_REACH + size,), np.uint64, buffer, strides=(1,)
        ).copy()
        lagged = np.ndarray(
            (_REPEAT_REACH + 1, size), np.uint64, ngrams, strides=(8, 8)
        )
        is_repeated = (lagged[:-1] == lagged[-1]).any(axis=0)
        symbols = np.full(end - start, _EDGE)
        byte_values = np.frombuffer(buffer, np.uint8)[lookback:]
        symbols[offset - start : offset - start + size] = (
            byte_values + _REPEATED * is_repeated
        )
        yield symbols
