"""A small convolutional network over bytes, trained and applied in numpy.

Filters of several widths slide over fixed-length windows of bytes. As a byte is one of 256
values, a filter is a table of 256 weights for each of its places, and its response the sum of
the entries that the bytes select. The highest response of each filter in a window goes
through a rectifier and a softmax layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTHS = (2, 3, 4, 5)
FILTERS = 16
#: Windows that are processed together.
BATCH = 256


@dataclass
class Network:
    """Weights: for each width an array (place, byte, filter), its biases, and the softmax layer."""

    tables: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, classes: int, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        tables = [draw(width, 256, FILTERS, scale=0.3 / width**0.5) for width in WIDTHS]
        biases = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
        return cls(tables, biases, draw(len(WIDTHS) * FILTERS, classes, scale=0.1), np.zeros(classes, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [*self.tables, *self.biases, self.dense, self.bias]

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """For each width, all filters' responses at every place: (window, place, filter)."""
        found = []
        for table in self.tables:
            places = windows.shape[1] - len(table) + 1
            total = table[0].take(windows[:, :places], axis=0)
            for k in range(1, len(table)):
                total += table[k].take(windows[:, k : k + places], axis=0)
            found.append(total)
        return found

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of each class for every window."""
        parts = []
        for at in range(0, len(windows), BATCH):
            pooled = [r.max(axis=1) + b for r, b in zip(self.responses(windows[at : at + BATCH]), self.biases)]
            parts.append(_log_softmax(np.maximum(np.hstack(pooled), 0) @ self.dense + self.bias))
        return np.concatenate(parts) if parts else np.zeros((0, len(self.bias)), np.float32)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of `weights`."""
        responses = self.responses(windows)
        at = [r.argmax(axis=1) for r in responses]
        pooled = np.hstack([np.take_along_axis(r, a[:, None], 1)[:, 0] + b for r, a, b in zip(responses, at, self.biases)])
        active = np.maximum(pooled, 0)
        error = np.exp(_log_softmax(active @ self.dense + self.bias))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.dense.T) * (pooled > 0)
        tables, biases, rows = [], [], np.arange(len(windows))[:, None]
        for k, (table, places) in enumerate(zip(self.tables, at)):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            gradient = np.zeros_like(table)
            for place in range(len(table)):
                # Only the bytes under a filter's highest response learn.
                np.add.at(gradient[place], (windows[rows, places + place], np.arange(FILTERS)), part)
            tables.append(gradient)
            biases.append(part.sum(axis=0))
        return [*tables, *biases, active.T @ error, error.sum(axis=0)]


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(windows: np.ndarray, labels: np.ndarray, classes: int, epochs: int = 8, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit a network to labelled windows with Adam and a falling rate. Equal input gives equal weights."""
    network, rng = Network.random(classes, seed), np.random.default_rng(seed)
    weights = network.weights()
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, steps = 0, epochs * -(-len(windows) // 64)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 64):
            batch, step = order[start : start + 64], step + 1
            pace = rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for w, g, m, s in zip(weights, network.gradients(windows[batch], labels[batch]), means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= (pace * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return network
