"""Byte-level convolutional text classifier (based on Kim, 2014), trained with Adam."""

import numpy as np

PAD_ID = 256
BATCH_SIZE = 64

_EMBEDDING_DIM = 8
_FILTER_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_LEARNING_RATE = 0.02
_MIN_CROP_LENGTH = 8

RECEPTIVE_FIELD = max(_FILTER_WIDTHS)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one column per byte range [start, end), truncated or right-padded with `PAD_ID` to `length`."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PAD_ID)
    )


class ByteNetwork:
    """CNN with byte embeddings, filters of several widths, max pooling over each window, ReLU and a softmax output.

    All filters share one weight matrix sized for the widest filter; narrower filters are zero-padded.
    """

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes in the receptive field and the filter activations for each position and window."""
        spans = np.lib.stride_tricks.sliding_window_view(
            windows, RECEPTIVE_FIELD, axis=0
        )
        embedded = (
            self.weights["embedding"]
            .take(spans, axis=0)
            .reshape(-1, RECEPTIVE_FIELD * _EMBEDDING_DIM)
        )
        return spans, (embedded @ self.weights["filters"]).reshape(*spans.shape[:2], -1)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, features @ self.weights["classes"] + self.weights["class_bias"]

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class logits per window."""
        return self._head(self._responses(windows)[1].max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. They flow only through each filter's argmax position."""
        spans, activations = self._responses(windows)
        features, logits = self._head(activations.max(axis=0))
        d_logits = (
            softmax(logits) - np.eye(logits.shape[1], dtype=logits.dtype)[labels]
        ) / len(labels)
        d_pooled = d_logits @ self.weights["classes"].T * (features > 0)
        pooled_bytes = spans[
            activations.argmax(axis=0), np.arange(len(labels))[:, None]
        ]
        inputs = self.weights["embedding"][pooled_bytes].reshape(*d_pooled.shape, -1)
        d_inputs = (d_pooled[:, :, None] * self.weights["filters"].T).reshape(
            -1, _EMBEDDING_DIM
        )
        return {
            "embedding": np.column_stack(
                [
                    np.bincount(pooled_bytes.ravel(), grad, PAD_ID + 1)
                    for grad in d_inputs.T
                ]
            ),
            "filters": np.einsum("wfi,wf->if", inputs, d_pooled),
            "filter_bias": d_pooled.sum(axis=0),
            "classes": features.T @ d_logits,
            "class_bias": d_logits.sum(axis=0),
        }

    @classmethod
    def train(
        cls, texts: list[bytes], labels: np.ndarray, window: int, steps: int, seed: int
    ) -> "ByteNetwork":
        """Train on non-empty texts with zero-based labels. Random-length crops help it generalise to short texts."""
        rng = np.random.default_rng(seed)
        n_classes = labels.max() + 1
        widths = np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        filter_mask = (
            np.arange(RECEPTIVE_FIELD * _EMBEDDING_DIM)[:, None]
            < widths * _EMBEDDING_DIM
        )
        initial_weights = {
            "embedding": rng.normal(0, 0.5, (PAD_ID + 1, _EMBEDDING_DIM)),
            "filters": rng.normal(
                0, (widths * _EMBEDDING_DIM) ** -0.5, filter_mask.shape
            )
            * filter_mask,
            "filter_bias": np.zeros(len(widths)),
            "classes": rng.normal(0, 0.05, (len(widths), n_classes)),
            "class_bias": np.zeros(n_classes),
        }
        network = cls(
            {
                name: values.astype(np.float32)
                for name, values in initial_weights.items()
            }
        )
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(text) for text in texts])
        text_starts = sizes.cumsum() - sizes
        first_moment = dict.fromkeys(initial_weights, 0.0)
        second_moment = dict.fromkeys(initial_weights, 0.0)
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(texts), size=BATCH_SIZE)
            lengths = np.minimum(
                rng.integers(_MIN_CROP_LENGTH, 3 * window // 2, BATCH_SIZE),
                sizes[batch_idx],
            )
            starts = text_starts[batch_idx] + rng.integers(
                sizes[batch_idx] - lengths + 1
            )
            windows = extract_windows(data, starts, starts + lengths, window)
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in network.gradients(windows, labels[batch_idx]).items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
                network.weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
            network.weights["filters"] *= filter_mask
        return network
