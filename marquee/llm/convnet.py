"""A byte-level convolutional network in numpy that gives a text one probability.

A text is cut into overlapping chunks of bytes that cover it to its end.
Learned filters slide over each chunk, each filter's highest response is kept
(max pooling), and a linear layer turns the responses into a score per chunk.
The chunk scores' mean and extremes give the probability for the whole text.
As all chunks have one size, a chunk of few different words shows in low
maxima, which is how repetition is noticed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHUNK = 256
STEP = 224
WIDTH = 8
STRIDE = 2
# Chunks that go through the network at once; bounds the memory for very long texts.
BATCH = 256


def chunks_of(text: bytes) -> np.ndarray:
    """Overlapping chunks of ``text``, one per row; the last is filled up with zero bytes."""
    n = max(1, -(-(len(text) - (CHUNK - STEP)) // STEP))
    padded = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class ConvNet:
    """Weights: byte embedding, filters with biases, the linear layer, and the combination of chunk scores."""

    embedding: np.ndarray  # (256, channels)
    filters: np.ndarray    # (WIDTH * channels, filters)
    bias: np.ndarray       # (filters,)
    out: np.ndarray        # (filters + 1,), the last is the intercept
    combine: np.ndarray    # weights of mean, lowest and highest chunk score, and the intercept

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """What each filter sees at each place: (chunks, places, WIDTH * channels)."""
        embedded = self.embedding[chunks]
        n, _, channels = embedded.shape
        view = np.lib.stride_tricks.sliding_window_view(embedded.reshape(n, -1), WIDTH * channels, axis=1)
        return view[:, ::STRIDE * channels]

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Each filter's highest response in each chunk."""
        windows = self._windows(chunks)
        n, places, size = windows.shape
        responses = np.ascontiguousarray(windows).reshape(-1, size) @ self.filters
        return np.tanh(responses.reshape(n, places, -1).max(axis=1) + self.bias)

    def chunk_scores(self, chunks: np.ndarray) -> np.ndarray:
        return np.concatenate([self.pooled(chunks[i:i + BATCH]) @ self.out[:-1] + self.out[-1]
                               for i in range(0, len(chunks), BATCH)])

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for every text, short texts sharing a pass."""
        result, start = np.zeros(len(texts)), 0
        while start < len(texts):
            end, size, parts = start, 0, []
            while end < len(texts) and (not parts or size < BATCH):
                parts.append(chunks_of(texts[end]))
                size += len(parts[-1])
                end += 1
            scores = self.chunk_scores(parts[0] if len(parts) == 1 else np.concatenate(parts))
            first = np.cumsum([0, *map(len, parts[:-1])])
            result[start:end] = sigmoid(summary(scores, first, np.array([len(p) for p in parts])) @ self.combine)
            start = end
        return result


def summary(scores: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean, lowest and highest chunk score of each text, and a one."""
    return np.stack([np.add.reduceat(scores, first) / sizes, np.minimum.reduceat(scores, first),
                     np.maximum.reduceat(scores, first), np.ones(len(first))], axis=1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def adam(weights: list[np.ndarray], rate: float):
    """An update function for ``weights`` in place."""
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0

    def update(gradients: list[np.ndarray]) -> None:
        nonlocal step
        step += 1
        for w, g, (m, v) in zip(weights, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    return update


def fit(texts: list[bytes], labels: np.ndarray, filters: int = 32, channels: int = 8, steps: int = 800,
        batch: int = 128, rate: float = 0.004, seed: int = 7) -> ConvNet:
    """Learn all weights from whole texts and their labels 0 and 1.

    The filters learn from chunks with their text's label, drawn so that every
    text and both labels count alike; the combination then learns from whole
    texts.
    """
    rng = np.random.default_rng(seed)
    net = ConvNet(
        rng.normal(0, 0.5, (256, channels)).astype("f4"), rng.normal(0, 0.15, (WIDTH * channels, filters)).astype("f4"),
        np.zeros(filters, "f4"), rng.normal(0, 0.1, filters + 1).astype("f4"), np.array([1.0, 0, 0, 0]))
    if not len(texts) or len(set(labels.tolist())) < 2:
        # One label only: its share is all there is to learn.
        net.combine[:] = 0, 0, 0, 2.0 if len(labels) and labels[0] else -2.0 if len(labels) else 0.0
        return net
    cut = [chunks_of(t) for t in texts]
    by_label = [np.flatnonzero(labels == k) for k in (0, 1)]
    update = adam([net.embedding, net.filters, net.bias, net.out], rate)
    for _ in range(steps):
        picked = np.concatenate([rng.choice(who, batch // 2) for who in by_label])
        chunks = np.stack([cut[i][rng.integers(len(cut[i]))] for i in picked])
        windows = net._windows(chunks)
        n, places, size = windows.shape
        responses = (np.ascontiguousarray(windows).reshape(-1, size) @ net.filters).reshape(n, places, -1)
        best = responses.argmax(axis=1)
        pooled = np.tanh(np.take_along_axis(responses, best[:, None], 1)[:, 0] + net.bias)
        error = (sigmoid(pooled @ net.out[:-1] + net.out[-1]) - labels[picked]).astype("f4") / n
        back = error[:, None] * net.out[:-1] * (1 - pooled ** 2)
        seen = windows[np.arange(n)[:, None], best]
        to_windows = (back[:, :, None] * net.filters.T).reshape(n, -1, WIDTH, channels)
        to_embedding = np.zeros_like(net.embedding)
        places_of = best[:, :, None] * STRIDE + np.arange(WIDTH)
        np.add.at(to_embedding, chunks[np.arange(n)[:, None, None], places_of], to_windows)
        update([to_embedding, np.einsum("nf,nfs->sf", back, seen), back.sum(0), np.append(error @ pooled, error.sum())])

    sizes = np.array([len(c) for c in cut])
    scores = net.chunk_scores(np.concatenate(cut))
    features = summary(scores, np.cumsum([0, *sizes[:-1]]), sizes)
    update = adam([net.combine], 0.02)
    for _ in range(1000):
        update([(sigmoid(features @ net.combine) - labels) @ features / len(labels) + 1e-4 * net.combine])
    return net
