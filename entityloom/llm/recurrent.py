"""A small bidirectional gated recurrent network over bytes, trained and run in numpy.

It labels every byte of fixed windows of text. Both directions run as one stacked batch.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
HIDDEN = 8


class ByteTagger:
    """Class probabilities for every byte of windows of WINDOW bytes.

    ``table`` holds what each of the 256 bytes gives to the three gates in either direction, ``recur`` the weights from
    state to gates, ``out`` and ``bias`` the weights from both states to classes. Arrays have their rows of text last,
    so that every gate is one contiguous block.
    """

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 0):
        rng, h = np.random.default_rng(seed), hidden
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "table": draw(2, 3 * h, 256, scale=0.3),
            "recur": draw(2, 3 * h, h, scale=h**-0.5),
            "out": draw(2, classes, h, scale=h**-0.5),
            "bias": np.zeros((classes, 1), dtype=np.float32),
        }

    def run(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Probabilities (WINDOW, classes, rows) for ``windows`` (rows, WINDOW) of bytes; ``keep`` gets each step's parts."""
        table, recur, out, bias = (self.weights[k] for k in ("table", "recur", "out", "bias"))
        rows, h = len(windows), recur.shape[2]
        codes = np.ascontiguousarray(windows.T).astype(np.intp)
        state = np.zeros((2, h, rows), dtype=np.float32)
        scores = np.empty((len(codes), len(bias), rows), dtype=np.float32)
        scores[:] = bias
        given = np.empty((2, 3 * h, rows), dtype=np.float32)
        for t in range(len(codes)):
            for way, at in ((0, t), (1, len(codes) - 1 - t)):
                np.take(table[way], codes[at], axis=1, out=given[way], mode="clip")
            past = recur @ state
            gates = given[:, : 2 * h] + past[:, : 2 * h]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:, :h], gates[:, h:]
            new = reset * past[:, 2 * h :]
            new += given[:, 2 * h :]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((state, update, reset, past[:, 2 * h :], new))
            state = state - new
            state *= update
            state += new
            scores[t] += out[0] @ state[0]
            scores[-1 - t] += out[1] @ state[1]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, labels: np.ndarray, mask: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over the masked bytes, by backpropagation through time."""
        recur, out = self.weights["recur"], self.weights["out"]
        h, steps = recur.shape[2], []
        wrong = self.run(windows, steps)
        wrong[:, labels, np.arange(len(labels))] -= 1
        wrong *= mask.T[:, None] / max(1, mask.sum())
        grads = {"recur": np.zeros_like(recur), "out": np.zeros_like(out), "bias": wrong.sum(axis=(0, 2))[:, None]}
        inputs, carry = [], np.zeros((2, h, len(labels)), dtype=np.float32)
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, past, new = steps[t]
            after = new + update * (state - new)
            error = np.stack([wrong[t], wrong[-1 - t]])
            grads["out"] += error @ after.transpose(0, 2, 1)
            carry += out.transpose(0, 2, 1) @ error
            d_new = carry * (1 - update) * (1 - new * new)
            # The gates are (1 + tanh(x)) / 2, whose slope is 2 g (1 - g).
            d_update = carry * (state - new) * 2 * update * (1 - update)
            d_reset = d_new * past * 2 * reset * (1 - reset)
            inputs.append(np.concatenate([d_update, d_reset, d_new], axis=1))
            d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            grads["recur"] += d_past @ state.transpose(0, 2, 1)
            carry = carry * update + recur.transpose(0, 2, 1) @ d_past
        given = np.stack(inputs[::-1])
        grads["table"] = np.empty_like(self.weights["table"])
        for way, codes in enumerate((windows.T.ravel(), windows.T[::-1].ravel())):
            for gate in range(3 * h):
                grads["table"][way, gate] = np.bincount(codes, given[:, way, gate].ravel(), 256)
        return grads

    def fit(self, windows: np.ndarray, labels: np.ndarray, mask: np.ndarray, steps: int = 500, batch: int = 192, rate: float = 0.02, seed: int = 0) -> ByteTagger:
        """Adam over random batches, with a rate that falls to a tenth."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            some = rng.integers(0, len(labels), batch)
            now = rate * (1 - 0.9 * step / steps)
            for k, g in self.gradients(windows[some], labels[some], mask[some]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= (now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self
