"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

CHARACTERS = 99      # printable ASCII in lower case, other letters, blanks, the rest, padding
PADDING = CHARACTERS - 1


def character_ids(text: str) -> np.ndarray:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) != len(text):  # a few letters grow when lower-cased
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 32, 96, np.where(codes < 127, codes - 32, np.where(codes > 0xBF, 95, 97))).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


class Tagger:
    """Scores a tag for each character of a window and decodes the best path."""

    def __init__(self, tags: int, hidden: int = 24, seed: int = 0):
        r = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        self.p = {"out": r.normal(0, 0.1, (2 * hidden, tags)), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        for way in ("on", "back"):
            self.p[f"{way}_x"] = r.normal(0, 0.1, (CHARACTERS, 4 * hidden))
            self.p[f"{way}_x"][:, hidden:2 * hidden] += 1  # remember at first
            self.p[f"{way}_h"] = r.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))

    def _lstm(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """x: (length, windows).  Hidden states in reading order, and what the gradient needs."""
        n, h, c = self.hidden, np.zeros((x.shape[1], self.hidden)), np.zeros((x.shape[1], self.hidden))
        wx, wh, out, steps = self.p[f"{way}_x"], self.p[f"{way}_h"], [], []
        for row in x:
            z = wx[row] + h @ wh
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            before, old = h, c
            c = gates[:, n:2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            h = gates[:, 2 * n:] * squashed
            out.append(h)
            steps.append((row, before, old, gates, new, squashed))
        return np.stack(out), steps

    def _lstm_gradient(self, way: str, steps: list, dout: np.ndarray, grad: dict) -> None:
        n, wh = self.hidden, self.p[f"{way}_h"]
        dh, dc = np.zeros_like(dout[0]), np.zeros_like(dout[0])
        for (row, before, old, gates, new, squashed), d in zip(reversed(steps), dout[::-1]):
            dh = dh + d
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            dc = dc + dh * o * (1 - squashed ** 2)
            dz = np.concatenate((dc * new * i * (1 - i), dc * old * f * (1 - f),
                                 dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)), axis=1)
            np.add.at(grad[f"{way}_x"], row, dz)
            grad[f"{way}_h"] += before.T @ dz
            dh, dc = dz @ wh.T, dc * f

    def _states(self, x: np.ndarray) -> tuple[np.ndarray, list, list]:
        on, a = self._lstm(x, "on")
        back, b = self._lstm(x[::-1], "back")
        return np.concatenate((on, back[::-1]), axis=2), a, b

    def gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of windows (windows, length) with true tags, and its gradient."""
        x, y = x.T, tags.T
        length, n = x.shape
        states, on, back = self._states(x)
        scores, move, here = states @ self.p["out"] + self.p["bias"], self.p["move"], np.arange(n)
        before, after = [scores[0]], [np.zeros((n, self.tags))]
        for s in scores[1:]:
            before.append(_log_sum(before[-1][:, :, None] + move, 1) + s)
        for s in scores[:0:-1]:
            after.append(_log_sum(move + (s + after[-1])[:, None, :], 2))
        after = after[::-1]
        whole = _log_sum(before[-1], 1)
        dscores = np.exp(np.stack(before) + np.stack(after) - whole[:, None])
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        for t in range(1, length):
            pair = before[t - 1][:, :, None] + move + (scores[t] + after[t])[:, None, :] - whole[:, None, None]
            grad["move"] += np.exp(pair).sum(axis=0)
            np.add.at(grad["move"], (y[t - 1], y[t]), -1)
        true = scores[np.arange(length)[:, None], here, y].sum() + move[y[:-1], y[1:]].sum()
        dscores[np.arange(length)[:, None], here, y] -= 1
        grad["out"] = np.tensordot(states, dscores, ((0, 1), (0, 1)))
        grad["bias"] = dscores.sum(axis=(0, 1))
        dstates = dscores @ self.p["out"].T
        self._lstm_gradient("on", on, dstates[:, :, :self.hidden], grad)
        self._lstm_gradient("back", back, dstates[::-1, :, self.hidden:], grad)
        return float(whole.sum() - true) / n, {k: g / n for k, g in grad.items()}

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Tagger:
        """Adam over random batches; the rate falls to zero."""
        r = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = r.integers(0, len(x), min(batch, len(x)))
            _, grad = self.gradient(x[some], tags[some])
            size = np.sqrt(sum((g ** 2).sum() for g in grad.values()))
            for k, g in grad.items():
                g = g * min(1.0, 5 / (size + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g ** 2
                self.p[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best path of tags of each window (windows, length)."""
        scores = self._states(x.T)[0] @ self.p["out"] + self.p["bias"]
        best, origin = scores[0], []
        for s in scores[1:]:
            paths = best[:, :, None] + self.p["move"]
            origin.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + s
        path = [best.argmax(axis=1)]
        for o in reversed(origin):
            path.append(o[np.arange(len(x)), path[-1]])
        return np.stack(path[::-1], axis=1)
