"""A small convolutional network that classifies fixed-length windows of bytes.

Bytes are embedded and convolved with filters of several widths, followed by global max pooling and
a softmax layer (Kim, "Convolutional neural networks for sentence classification", 2014).
"""

from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_SIZE = 64
KERNEL_WIDTHS = (2, 3, 4)
# Token ID used to pad a window that extends past the end of its text.
PADDING_ID = 256

_EMBEDDING_DIM = 8
_LEARNING_RATE = 0.02
_ADAM_BETAS = (0.9, 0.999)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of ``WINDOW_SIZE`` token IDs per start, padded from its end offset on."""
    indices = starts + np.arange(WINDOW_SIZE)[:, None]
    return np.where(
        indices < ends, data.take(indices, mode="clip"), np.intp(PADDING_ID)
    )


class ByteNetwork:
    """Byte-level CNN. All filters share one kernel matrix, with the narrower ones zero-padded."""

    def __init__(
        self, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ):
        def init_normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        filter_sizes = np.repeat(KERNEL_WIDTHS, filters_per_width) * _EMBEDDING_DIM
        self._used = np.arange(max(filter_sizes))[:, None] < filter_sizes
        self.weights = {
            "embedding": init_normal(PADDING_ID + 1, _EMBEDDING_DIM, scale=0.3),
            "kernel": init_normal(*self._used.shape, scale=0.2) * self._used,
            "bias": np.zeros(len(filter_sizes), np.float32),
            "output": init_normal(len(filter_sizes), num_classes, scale=0.1),
            "prior": np.zeros(num_classes, np.float32),
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities for each column of ``windows``."""
        _, _, feature_maps = self._convolve(windows)
        return self._classify(feature_maps.max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each entry in ``weights``."""
        ngrams, patches, feature_maps = self._convolve(windows)
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.weights["output"].T * (features > 0)
        # Max pooling backpropagates each filter's gradient only to its argmax position.
        max_indices = (feature_maps.argmax(axis=0), np.arange(len(labels))[:, None])
        flat_indices = ngrams[max_indices][..., None] * _EMBEDDING_DIM + np.arange(
            _EMBEDDING_DIM
        )
        grad_patches = grad_pooled[..., None] * self.weights["kernel"].T
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_patches.ravel(), self.weights["embedding"].size
        )
        return {
            "embedding": grad_embedding.reshape(-1, _EMBEDDING_DIM),
            "kernel": np.einsum("wfk,wf->kf", patches[max_indices], grad_pooled)
            * self._used,
            "bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "prior": grad_logits.sum(axis=0),
        }

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Run ``steps`` Adam updates on (windows, labels) batches, decaying the learning rate."""
        first_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        beta1, beta2 = _ADAM_BETAS
        for step, batch in zip(range(1, steps + 1), batches):
            lr = _LEARNING_RATE * (1 - (step - 1) / steps)
            lr *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] += (1 - beta1) * (gradient - first_moments[name])
                second_moments[name] += (1 - beta2) * (
                    gradient**2 - second_moments[name]
                )
                self.weights[name] -= (
                    lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ngrams = sliding_window_view(windows, max(KERNEL_WIDTHS), axis=0)
        patches = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(*ngrams.shape[:2], -1)
        )
        feature_maps = patches.reshape(-1, patches.shape[2]) @ self.weights["kernel"]
        return ngrams, patches, feature_maps.reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["bias"], 0)
        logits = features @ self.weights["output"] + self.weights["prior"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
