"""A small convolutional network over the bytes of a text, in numpy.

A text is read as windows of ``WIDTH`` bytes, one every ``STRIDE`` bytes. Each
filter responds to every window, the responses are max-pooled over chunks that
overlap by half and together cover the whole text, and a logistic layer turns
the average and the largest chunk response of each filter into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIM, WIDTH, FILTERS = 8, 8, 48
STRIDE = WIDTH // 2
HALF_CHUNK = 64  # windows in half a chunk: 256 bytes, so chunks span 512


@dataclass
class ByteCnn:
    """Weights: byte embedding, filters with bias, and the logistic layer."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    head: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> ByteCnn:
        draw = lambda *shape: rng.standard_normal(shape).astype(np.float32)
        return cls(draw(256, DIM) * 0.5, draw(WIDTH * DIM, FILTERS) * (WIDTH * DIM) ** -0.5,
                   np.zeros(FILTERS, np.float32), draw(2 * FILTERS) * 0.01,
                   np.zeros((), np.float32))

    def windows(self, data: np.ndarray) -> np.ndarray:
        """The embedded windows, one row each; the text is padded with zero bytes to fill the last."""
        count = max(1, -(-(len(data) - WIDTH) // STRIDE) + 1)
        padded = np.zeros((count - 1) * STRIDE + WIDTH, np.uint8)
        padded[:len(data)] = data
        rows = self.embedding[padded]
        return np.lib.stride_tricks.as_strided(
            rows, (count, WIDTH * DIM), (STRIDE * DIM * rows.itemsize, rows.itemsize))

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Each filter's response to each window. Neighbouring windows share half their bytes, so
        every half is multiplied once, by both halves of the filters."""
        half = STRIDE * DIM
        steps = np.vstack([windows[:, :half], windows[-1:, half:]])
        parts = steps @ np.hstack([self.filters[:half], self.filters[half:]])
        return parts[:-1, :FILTERS] + parts[1:, FILTERS:]

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """The largest response of each filter in each half chunk."""
        responses = self.responses(windows)
        even = len(responses) // HALF_CHUNK * HALF_CHUNK
        halves = responses[:even].reshape(-1, HALF_CHUNK, FILTERS).max(1)
        return halves if even == len(responses) else np.vstack([halves, responses[even:].max(0)])

    def features(self, data: np.ndarray, block: int = 1 << 16) -> np.ndarray:
        """Average and largest chunk response of each filter, computed in blocks so that memory
        stays bounded for texts of any length."""
        windows = self.windows(data)
        halves = np.concatenate([self.pooled(windows[i:i + block]) for i in range(0, len(windows), block)])
        return summarise(np.maximum(halves + self.bias, 0))

    def probability(self, text: str) -> float:
        """Probability of label 1; an empty text is scored as one window of zero bytes."""
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        return float(sigmoid(self.features(data) @ self.head + self.offset))


def chunks(halves: np.ndarray) -> np.ndarray:
    """Overlapping chunks: each joins two neighbouring halves."""
    return np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves


def summarise(halves: np.ndarray) -> np.ndarray:
    pooled = chunks(halves)
    return np.concatenate([pooled.mean(0), pooled.max(0)])


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[str], labels: list[int], examples: int = 9_000, rate: float = 0.004, batch: int = 16,
        seed: int = 7) -> ByteCnn:
    """Train by stochastic gradient descent with Adam on the logistic loss, over and again until
    ``examples`` texts have been shown.

    Only the window with the largest response carries a gradient through the
    pooling, so a step costs little more than a forward pass.
    """
    rng = np.random.default_rng(seed)
    net = ByteCnn.fresh(rng)
    data = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts]
    order, epochs = np.arange(len(data)), -(-examples // max(1, len(data)))
    names = ("embedding", "filters", "bias", "head", "offset")
    moments = {n: (np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))) for n in names}
    step = 0
    for epoch in range(epochs):
        rng.shuffle(order)
        for start in range(0, len(order), batch):
            grads = {n: np.zeros_like(getattr(net, n)) for n in names}
            picked = order[start:start + batch]
            for i in picked:
                add_gradient(net, data[i], labels[i], grads)
            step += 1
            pace = rate * (1 - epoch / epochs) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            for n in names:
                g = grads[n] / len(picked)
                first, second = moments[n]
                moments[n] = first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
                setattr(net, n, getattr(net, n) - pace * first / (np.sqrt(second) + 1e-8))
    return net


def add_gradient(net: ByteCnn, data: np.ndarray, label: int, grads: dict[str, np.ndarray],
                 block: int = 1 << 16) -> None:
    """Add a text's gradient, computed in blocks of windows as the features are."""
    windows, columns = net.windows(data), np.arange(FILTERS)
    blocks = [(i, windows[i:i + block]) for i in range(0, len(windows), block)]
    peaks, halves = [], []
    for _, part in blocks:
        responses = net.responses(part)
        starts = range(0, len(part), HALF_CHUNK)
        peaks.append(np.stack([s + responses[s:s + HALF_CHUNK].argmax(0) for s in starts]))
        halves.append(np.maximum(responses[peaks[-1], columns] + net.bias, 0))
    halves = np.concatenate(halves)
    features = summarise(halves)
    error = np.float32(sigmoid(features @ net.head + net.offset) - label)
    grads["head"] += error * features
    grads["offset"] += error

    left = halves[:-1] >= halves[1:] if len(halves) > 1 else np.ones_like(halves, bool)
    winner = np.arange(len(left))[:, None] + ~left  # the half chunk each chunk took its maximum from
    pooled = chunks(halves)
    back = np.tile(error * net.head[:FILTERS] / len(pooled), (len(pooled), 1)).astype(np.float32)
    back[pooled.argmax(0), columns] += error * net.head[FILTERS:]
    into = np.zeros_like(halves)
    np.add.at(into, (winner, np.broadcast_to(columns, winner.shape)), back)
    into *= halves > 0

    grads["bias"] += into.sum(0)
    padded = np.pad(data, (0, WIDTH))
    for (first, part), at in zip(blocks, peaks):
        back = np.zeros((len(part), FILTERS), np.float32)
        back[at, columns] = into[first // HALF_CHUNK:][:len(at)]
        grads["filters"] += np.ascontiguousarray(part).T @ back
        share = (back @ net.filters.T).reshape(-1, DIM).T.copy()
        places = (np.arange(first, first + len(part))[:, None] * STRIDE + np.arange(WIDTH)).ravel()
        read = padded[np.minimum(places, len(data))]
        for d in range(DIM):
            grads["embedding"][:, d] += np.bincount(read, share[d], 256)
