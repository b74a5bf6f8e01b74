"""A small convolutional network over byte windows, implemented in NumPy.

Filters of several widths are convolved with the one-hot encoded bytes and max-pooled, and a
softmax layer maps the pooled features to class probabilities (based on Kim, "Convolutional neural
networks for sentence classification", 2014).
"""

from typing import NamedTuple

import numpy as np

KERNEL_WIDTHS = (1, 2, 3, 4)
POSITIONS = 96
# Consecutive windows overlap so that the widest filter covers every position in a text.
WINDOW_BYTES = POSITIONS + max(KERNEL_WIDTHS) - 1
PAD_BYTE = ord(" ")

_TRAIN_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_INFERENCE_BATCH_SIZE = 256


class Network(NamedTuple):
    """Model parameters: ``kernels[tap, byte, filter]``, filter ``biases`` and the softmax layer."""

    kernels: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    output_biases: np.ndarray

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU features and class probabilities for max-pooled activations."""
        features = np.maximum(pooled + self.biases, 0)
        logits = features @ self.output + self.output_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Predictor:
    """Runs inference using precomputed activations for every byte pair."""

    def __init__(self, network: Network):
        self._network = network
        self._by_pair = [
            (first[:, None] + second[None, :]).reshape(256 * 256, -1)
            for first, second in zip(
                network.kernels[::2], network.kernels[1::2], strict=True
            )
        ]

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.full((len(windows), len(self._network.biases)), -np.inf, np.float32)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            rows = slice(start, start + _INFERENCE_BATCH_SIZE)
            by_position = np.ascontiguousarray(windows[rows].T, np.intp)
            pairs = by_position[:-1] << 8 | by_position[1:]
            batch_max = pooled[rows]
            for position in range(POSITIONS):
                activations = self._by_pair[0].take(pairs[position], axis=0)
                for step, table in enumerate(self._by_pair[1:], 1):
                    activations += table.take(pairs[position + 2 * step], axis=0)
                np.maximum(batch_max, activations, out=batch_max)
        return self._network.classify(pooled)[1]


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradients of the mean cross-entropy loss.

    Because of max pooling, each filter only receives a gradient at its argmax position.
    """
    activations = sum(
        kernel[windows[:, tap : tap + POSITIONS]]
        for tap, kernel in enumerate(network.kernels)
    )
    features, d_logits = network.classify(activations.max(axis=1))
    d_logits[np.arange(len(labels)), labels] -= 1
    d_logits /= len(labels)
    d_pooled = (d_logits @ network.output.T) * (features > 0)
    max_positions = activations.argmax(axis=1)
    n_filters = len(network.biases)
    d_kernels = np.zeros_like(network.kernels)
    for tap, d_kernel in enumerate(d_kernels):
        input_bytes = np.take_along_axis(windows, max_positions + tap, axis=1)
        np.add.at(d_kernel, (input_bytes, np.arange(n_filters)), d_pooled)
    return Network(
        d_kernels, d_pooled.sum(axis=0), features.T @ d_logits, d_logits.sum(axis=0)
    )


def train(
    windows: np.ndarray, labels: np.ndarray, filters_per_width: int, steps: int
) -> Network:
    """Train a network with Adam, using class-balanced sampling.

    About half of the windows are randomly truncated so that the model also learns short texts.
    """
    rng = np.random.default_rng(0)
    widths = np.repeat(KERNEL_WIDTHS, filters_per_width)
    class_sizes = np.bincount(labels)
    kernel_mask = (np.arange(max(KERNEL_WIDTHS))[:, None] < widths)[:, None, :]
    n_filters = len(widths)
    n_classes = len(class_sizes)
    shapes = [
        (max(KERNEL_WIDTHS), 256, n_filters),
        n_filters,
        (n_filters, n_classes),
        n_classes,
    ]
    network = Network(
        *(rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes)
    )
    network.kernels[:] *= kernel_mask
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    weights = 1 / class_sizes[labels]
    batches = rng.choice(
        len(labels), (steps, _TRAIN_BATCH_SIZE), p=weights / weights.sum()
    )
    for step, rows in enumerate(batches, 1):
        mask = np.arange(WINDOW_BYTES) < rng.integers(
            8, 2 * WINDOW_BYTES, (_TRAIN_BATCH_SIZE, 1)
        )
        grads = compute_gradients(
            network, np.where(mask, windows[rows], PAD_BYTE), labels[rows]
        )
        grads.kernels[:] *= kernel_mask
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return network
