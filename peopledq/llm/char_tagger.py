"""A bidirectional LSTM over characters with a conditional random field on top, in numpy.

Windows of ``WIDTH`` characters go in as classes of characters, and one tag for each
character comes out.  Tag 0 is text; kind ``k`` begins with tag ``2 * k + 1`` and goes on
with ``2 * k + 2``.
"""

from __future__ import annotations

import numpy as np

WIDTH = 64
HIDDEN = 12
#: Marks that keep a class of their own; the others are capital, small letter, digit, blank, non-ASCII and the rest.
MARKS = "@.+-()_%/:=,#|"
CLASSES = len(MARKS) + 7


def character_classes(text: str) -> np.ndarray:
    """Class 0 is for U+FFFF, which fills up windows beyond the end of a text."""
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(128, 6 + len(MARKS), np.uint8)
    table[65:91], table[97:123], table[48:58], table[[9, 10, 11, 12, 13, 32]] = 1, 2, 3, 4
    table[[ord(m) for m in MARKS]] = np.arange(len(MARKS)) + 6
    return np.where(c < 128, table[np.minimum(c, 127)], np.where(c == 0xFFFF, 0, 5)).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Parameters by name; ``in_``, ``loop_`` and ``bias_`` exist for each direction."""

    def __init__(self, kinds: int, seed: int = 0):
        draw = np.random.RandomState(seed)
        tags = 2 * kinds + 1
        self.p = {"out": draw.randn(2 * HIDDEN, tags) * 0.1, "out_bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for d in ("ahead", "back"):
            self.p |= {f"in_{d}": draw.randn(CLASSES, 4 * HIDDEN) * 0.3, f"loop_{d}": draw.randn(HIDDEN, 4 * HIDDEN) * 0.2, f"bias_{d}": np.zeros(4 * HIDDEN)}
            self.p[f"bias_{d}"][HIDDEN:2 * HIDDEN] = 1
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _run(self, x: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (window, place, unit) in the given direction; ``keep`` gets what learning needs."""
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        out = np.empty((*x.shape, HIDDEN), np.float32)
        for t in range(x.shape[1]) if d == "ahead" else range(x.shape[1] - 1, -1, -1):
            z = self.p[f"in_{d}"][x[:, t]] + h @ self.p[f"loop_{d}"] + self.p[f"bias_{d}"]
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, axis=1)
            before, c = (h, c), f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            out[:, t] = h
            if keep is not None:
                keep.append((t, *before, i, f, o, new, squashed))
        return out

    def emissions(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self._run(x, "ahead"), self._run(x, "back")], axis=2) @ self.p["out"] + self.p["out_bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window as a whole."""
        e = self.emissions(x)
        best, came = e[:, 0], np.empty(e.shape, np.int8)
        for t in range(1, e.shape[1]):
            ways = best[:, :, None] + self.p["moves"]
            came[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + e[:, t]
        tags = np.empty(x.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(e.shape[1] - 1, 0, -1):
            tags[:, t - 1] = came[np.arange(len(x)), t, tags[:, t]]
        return tags

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tags, by parameter."""
        n, width = x.shape
        kept: dict[str, list] = {"ahead": [], "back": []}
        states = np.concatenate([self._run(x, d, kept[d]) for d in kept], axis=2)
        e, moves = states @ self.p["out"] + self.p["out_bias"], self.p["moves"]
        ahead, back = np.empty_like(e), np.zeros_like(e)
        ahead[:, 0] = e[:, 0]
        for t in range(1, width):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + e[:, t]
        for t in range(width - 2, -1, -1):
            back[:, t] = _log_sum(moves + (e[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        change = np.exp(ahead + back - total[:, None, None])
        np.put_along_axis(change, tags[:, :, None], np.take_along_axis(change, tags[:, :, None], 2) - 1, 2)
        change /= n
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        for t in range(1, width):
            pairs = ahead[:, t - 1, :, None] + moves + (e[:, t] + back[:, t])[:, None, :] - total[:, None, None]
            g["moves"] += np.exp(pairs).sum(axis=0) / n
        np.add.at(g["moves"], (tags[:, :-1], tags[:, 1:]), -1 / n)
        g["out"], g["out_bias"] = np.tensordot(states, change, ((0, 1), (0, 1))), change.sum(axis=(0, 1))
        to_states = change @ self.p["out"].T
        for d, part in (("ahead", to_states[:, :, :HIDDEN]), ("back", to_states[:, :, HIDDEN:])):
            dh = dc = np.zeros((n, HIDDEN), np.float32)
            for t, h, c, i, f, o, new, squashed in reversed(kept[d]):
                dh = dh + part[:, t]
                dc = dc + dh * o * (1 - squashed ** 2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
                np.add.at(g[f"in_{d}"], x[:, t], dz)
                g[f"loop_{d}"] += h.T @ dz
                g[f"bias_{d}"] += dz.sum(axis=0)
                dh, dc = dz @ self.p[f"loop_{d}"].T, dc * f
        return g

    def learn(self, x: np.ndarray, tags: np.ndarray, *, epochs: int = 6, batch: int = 128, rate: float = 0.02, seed: int = 0) -> Tagger:
        """Adam over shuffled batches."""
        draw, tags, step = np.random.RandomState(seed), tags.astype(np.int64), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            order = draw.permutation(len(x))
            for a in range(0, len(x), batch):
                step += 1
                for k, g in self.gradients(x[order[a:a + batch]], tags[order[a:a + batch]]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.p[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self
