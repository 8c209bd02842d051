"""A bidirectional gated recurrent network over words with attention pooling, in numpy.

A word goes in as two vectors: one of its own, found by a hash, and the mean of those of its
letters, each taken with its neighbours.  So respelled and inflected words resemble the
ones they come from.  Attention weighs the states at all words of a window, and the pooled
state gives one logit for the window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from peopledq.llm import texts

WIDTH = 24
HIDDEN = 8
#: Length of the vector of a word, and of the one from its letters.
SIZE = 8
WORD_BINS = 1 << 14
LETTER_BINS = 1 << 12


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Of ``x``, which is overwritten."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _bins(values: np.ndarray, bins: int) -> np.ndarray:
    return (texts.mix(values.astype(np.uint64)) >> np.uint64(64 - bins.bit_length() + 1)).astype(np.int64)


class Vocabulary:
    """The distinct words of a piece of text: the bin of each, and the bins of its letters from ``starts`` on."""

    def __init__(self, words: pa.Array):
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if len(words) else np.empty(0, np.uint8)
        self.starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        self.sizes = (ends - self.starts).astype(np.float32)
        self.words = _bins(texts.span_hashes(data, self.starts, ends), WORD_BINS)
        padded = np.concatenate([[0], data, [0]]).astype(np.uint32)
        before, after = padded[:-2].copy(), padded[2:].copy()
        before[self.starts], after[ends - 1] = 0, 0
        self.letters = _bins((before << 16) | (padded[1:-1] << 8) | after, LETTER_BINS)


class Network:
    """Parameters by name; ``in_``, ``loop_`` and ``bias_`` exist for each direction."""

    def __init__(self, seed: int = 0):
        draw = np.random.RandomState(seed)
        self.p = {"words": draw.randn(WORD_BINS, SIZE) * 0.02, "letters": draw.randn(LETTER_BINS, SIZE) * 0.1,
                  "attention": draw.randn(2 * HIDDEN) * 0.3, "out": draw.randn(2 * HIDDEN) * 0.3, "out_bias": np.zeros(1)}
        for d in ("ahead", "back"):
            self.p |= {f"in_{d}": draw.randn(2 * SIZE, 3 * HIDDEN) * 0.4, f"loop_{d}": draw.randn(HIDDEN, 3 * HIDDEN) * 0.2, f"bias_{d}": np.zeros(3 * HIDDEN)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.own = np.ones((WORD_BINS, 1), np.float32)

    def know(self, words: Vocabulary, chosen: np.ndarray) -> None:
        """Only the chosen words keep a vector of their own; the letters stand for all others."""
        self.own[:] = 0
        self.own[words.words[chosen]] = 1

    def vectors(self, known: Vocabulary) -> np.ndarray:
        """The input for each distinct word, and zeros for the place after a text's end."""
        out = np.zeros((len(known.words) + 1, 2 * SIZE), np.float32)
        if len(known.words):
            out[:-1, :SIZE] = self.p["words"][known.words] * self.own[known.words]
            out[:-1, SIZE:] = np.add.reduceat(self.p["letters"][known.letters], known.starts, axis=0) / known.sizes[:, None]
        return out

    def _run(self, vectors: np.ndarray, x: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """States (window, place, unit) in the given direction; ``keep`` gets what learning needs."""
        gates = [np.ascontiguousarray(g) for g in np.split(vectors @ self.p[f"in_{d}"] + self.p[f"bias_{d}"], 3, axis=1)]
        loop = [np.ascontiguousarray(u) for u in np.split(self.p[f"loop_{d}"], 3, axis=1)]
        h, out = np.zeros((len(x), HIDDEN), self.p["out"].dtype), np.empty((*x.shape, HIDDEN), self.p["out"].dtype)
        for t in range(x.shape[1]) if d == "ahead" else range(x.shape[1] - 1, -1, -1):
            word = x[:, t]
            z, r = (_sigmoid(gates[i].take(word, axis=0) + h @ loop[i]) for i in (0, 1))
            own = h @ loop[2]
            new = np.tanh(gates[2].take(word, axis=0) + r * own)
            if keep is not None:
                keep.append((t, h, z, r, new, own))
            h = new + z * (h - new)
            out[:, t] = h
        return out

    def _pooled(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = np.where(there, states @ self.p["attention"], np.float32(-30))
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        return weight, np.einsum("nt,nth->nh", weight, states)

    def logits(self, known: Vocabulary, x: np.ndarray) -> np.ndarray:
        """One for each window of ``x``, which holds places in the vocabulary, or its size beyond a text's end."""
        vectors = self.vectors(known)
        states = np.concatenate([self._run(vectors, x, d) for d in ("ahead", "back")], axis=2)
        return self._pooled(states, x < len(known.words))[1] @ self.p["out"] + self.p["out_bias"]

    def gradients(self, known: Vocabulary, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss of the windows, by parameter."""
        vectors, kept = self.vectors(known), {"ahead": [], "back": []}
        states = np.concatenate([self._run(vectors, x, d, kept[d]) for d in kept], axis=2)
        weight, pooled = self._pooled(states, x < len(known.words))
        change = (_sigmoid(pooled @ self.p["out"] + self.p["out_bias"]) - labels) / np.float32(len(x))
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["out_bias"][0] = change @ pooled, change.sum()
        to_pooled = change[:, None] * self.p["out"]
        to_weight = np.einsum("nh,nth->nt", to_pooled, states)
        to_weight = weight * (to_weight - (weight * to_weight).sum(axis=1, keepdims=True))
        g["attention"] = np.einsum("nt,nth->h", to_weight, states)
        to_states = weight[:, :, None] * to_pooled[:, None] + to_weight[:, :, None] * self.p["attention"]
        to_vectors = np.zeros_like(vectors)
        for d, part in (("ahead", to_states[:, :, :HIDDEN]), ("back", to_states[:, :, HIDDEN:])):
            loop, to_gates, dh = self.p[f"loop_{d}"], np.zeros((len(vectors), 3 * HIDDEN), np.float32), np.zeros((len(x), HIDDEN), np.float32)
            for t, h, z, r, new, own in reversed(kept[d]):
                dh = dh + part[:, t]
                dn = dh * (1 - z) * (1 - new * new)
                dz, dr = dh * (h - new) * z * (1 - z), dn * own * r * (1 - r)
                np.add.at(to_gates, x[:, t], np.concatenate([dz, dr, dn], axis=1))
                to_own = np.concatenate([dz, dr, dn * r], axis=1)
                g[f"loop_{d}"] += h.T @ to_own
                dh = dh * z + to_own @ loop.T
            g[f"in_{d}"], g[f"bias_{d}"] = vectors.T @ to_gates, to_gates.sum(axis=0)
            to_vectors += to_gates @ self.p[f"in_{d}"].T
        np.add.at(g["words"], known.words, to_vectors[:-1, :SIZE] * self.own[known.words])
        np.add.at(g["letters"], known.letters, np.repeat(to_vectors[:-1, SIZE:] / known.sizes[:, None], known.sizes.astype(np.int64), axis=0))
        return g


class Adam:
    """Steps of a size that adapts to each parameter."""

    def __init__(self, network: Network, rate: float):
        self.p, self.rate, self.step = network.p, rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))

    def take(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.999 * self.square[k] + 0.001 * g * g
            self.p[k] -= (self.rate * (self.mean[k] / (1 - 0.9 ** self.step)) / (np.sqrt(self.square[k] / (1 - 0.999 ** self.step)) + 1e-8)).astype(np.float32)
