"""A small character tagger: a bidirectional LSTM with a CRF over its outputs, in numpy.

Inputs are windows of equal length, given as small character codes.  All arrays have
time first, so that one step of a recurrence serves all windows at once.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _lstm(codes: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction, and what the way back needs."""
    size = u.shape[0]
    h = c = np.zeros((codes.shape[1], size), np.float32)
    out, kept = np.empty((*codes.shape, size), np.float32), []
    for t, x in enumerate(codes):
        gates = w[x] + h @ u
        i, f, o = (_sigmoid(gates[:, k * size : (k + 1) * size]) for k in range(3))
        g = np.tanh(gates[:, 3 * size :])
        before, last = c, h
        c = f * c + i * g
        squashed = np.tanh(c)
        h = out[t] = o * squashed
        kept.append((x, i, f, o, g, before, last, squashed))
    return out, kept


def _lstm_back(grad: np.ndarray, kept: list, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    dw, du = np.zeros_like(w), np.zeros_like(u)
    dh = dc = np.zeros_like(grad[0])
    for t in range(len(kept) - 1, -1, -1):
        x, i, f, o, g, before, last, squashed = kept[t]
        dh = dh + grad[t]
        dc = dc + dh * o * (1 - squashed**2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        np.add.at(dw, x, gates)
        du += last.T @ gates
        dh, dc = gates @ u.T, dc * f
    return dw, du


class Tagger:
    """Tags every character of a window."""

    def __init__(self, codes: int, tags: int, hidden: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.15, shape).astype(np.float32)

        self.p = {
            "wf": draw(codes, 4 * hidden),
            "uf": draw(hidden, 4 * hidden),
            "wb": draw(codes, 4 * hidden),
            "ub": draw(hidden, 4 * hidden),
            "out": draw(2 * hidden, tags),
            "bias": np.zeros(tags, np.float32),
            "move": draw(tags, tags),
        }

    def emissions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        forward, kept_f = _lstm(codes, self.p["wf"], self.p["uf"])
        backward, kept_b = _lstm(codes[::-1], self.p["wb"], self.p["ub"])
        hidden = np.concatenate([forward, backward[::-1]], axis=2)
        return hidden @ self.p["out"] + self.p["bias"], hidden, kept_f, kept_b

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradients."""
        scores, hidden, kept_f, kept_b = self.emissions(codes)
        move, (steps, n) = self.p["move"], codes.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _logsumexp(ahead[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _logsumexp(move + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[-1], 1)
        d = np.exp(ahead + back - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + move + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        rows, cols = np.arange(steps)[:, None], np.arange(n)
        gold = scores[rows, cols, tags].sum() + move[tags[:-1], tags[1:]].sum()
        d[rows, cols, tags] -= 1
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        dh = d @ self.p["out"].T
        size = dh.shape[2] // 2
        wf, uf = _lstm_back(dh[:, :, :size], kept_f, self.p["wf"], self.p["uf"])
        wb, ub = _lstm_back(dh[::-1, :, size:], kept_b, self.p["wb"], self.p["ub"])
        grads = {"wf": wf, "uf": uf, "wb": wb, "ub": ub, "out": np.einsum("tnh,tnk->hk", hidden, d), "bias": d.sum((0, 1)), "move": pairs}
        return float(total.sum() - gold) / n, {k: g / n for k, g in grads.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, passes: int = 4, batch: int = 64, rate: float = 0.02, seed: int = 7) -> Tagger:
        """Train on windows (one per row) with Adam; the same data give the same model."""
        rng = np.random.default_rng(seed)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        for _ in range(passes):
            for rows in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // batch)):
                step += 1
                _, grads = self.gradients(codes[rows].T, tags[rows].T)
                for k, g in grads.items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g * g
                    self.p[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """Most likely tags of each window (one per row)."""
        scores, move = self.emissions(codes.T)[0], self.p["move"]
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + move
            came[t] = ways.argmax(1)
            best = scores[t] + ways.max(1)
        out = np.empty(scores.shape[:2], np.int8)
        out[-1] = best.argmax(1)
        for t in range(len(scores) - 1, 0, -1):
            out[t - 1] = came[t][np.arange(out.shape[1]), out[t]]
        return out.T
