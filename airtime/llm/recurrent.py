"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of word vectors and gives one logit per window. Training is
plain back-propagation through time with Adam.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial_weights(inputs: int, hidden: int, seed: int) -> dict[str, np.ndarray]:
    """``f`` and ``b`` mark the forward and the backward direction; gates are reset, update, candidate."""
    random = np.random.default_rng(seed)
    scaled = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"pool": scaled(2 * hidden), "out": scaled(2 * hidden), "bias": np.zeros(1, np.float32)}
    for side in "fb":
        weights |= {f"in_{side}": scaled(inputs, 3 * hidden), f"to_{side}": scaled(hidden, 3 * hidden)}
        weights[f"start_{side}"] = np.zeros(3 * hidden, np.float32)
    return weights


def _run(weights: dict, side: str, gates: np.ndarray, rows: np.ndarray, steps: list | None) -> list[np.ndarray]:
    """States after each position; ``rows[:, t]`` are the rows of ``gates`` (projected inputs) at position ``t``."""
    to, hidden = weights[f"to_{side}"], len(weights[f"to_{side}"])
    state = np.zeros((len(rows), hidden), np.float32)
    length = rows.shape[1]
    states = [state] * length
    for t in range(length) if side == "f" else range(length - 1, -1, -1):
        given, past = gates[rows[:, t]], state @ to
        both = _sigmoid(given[:, : 2 * hidden] + past[:, : 2 * hidden])
        reset, update = both[:, :hidden], both[:, hidden:]
        candidate = np.tanh(given[:, 2 * hidden :] + reset * past[:, 2 * hidden :])
        if steps is not None:
            steps.append((t, state, past[:, 2 * hidden :], reset, update, candidate))
        state = candidate + update * (state - candidate)
        states[t] = state
    return states


def _pool(weights: dict, ahead: list, back: list, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logits, attention and the pooled states; positions that are not ``there`` get no attention."""
    hidden = ahead[0].shape[1]
    notice = np.stack([a @ weights["pool"][:hidden] + b @ weights["pool"][hidden:] for a, b in zip(ahead, back)], axis=1)
    notice = np.where(there, notice, -1e9)
    share = np.exp(notice - notice.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    pooled = np.zeros((len(there), 2 * hidden), np.float32)
    for t, (a, b) in enumerate(zip(ahead, back)):
        pooled[:, :hidden] += share[:, t, None] * a
        pooled[:, hidden:] += share[:, t, None] * b
    return pooled @ weights["out"] + weights["bias"], share, pooled


def window_logits(weights: dict, vectors: np.ndarray, rows: np.ndarray, there: np.ndarray) -> np.ndarray:
    """One logit per window; ``rows[w, t]`` is the row of ``vectors`` at position ``t`` of window ``w``."""
    states = [
        _run(weights, side, vectors @ weights[f"in_{side}"] + weights[f"start_{side}"], rows, None) for side in "fb"
    ]
    return _pool(weights, *states, there)[0]


def gradients(weights: dict, vectors: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over windows ``vectors[w, t]``."""
    count, length, inputs = vectors.shape
    flat = vectors.reshape(-1, inputs)
    rows = np.arange(count * length).reshape(count, length)
    steps = {"f": [], "b": []}
    states = {
        s: _run(weights, s, flat @ weights[f"in_{s}"] + weights[f"start_{s}"], rows, steps[s]) for s in "fb"
    }
    logits, share, pooled = _pool(weights, states["f"], states["b"], there)
    error = ((_sigmoid(logits) - labels) / count).astype(np.float32)
    out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * weights["out"]
    hidden = states["f"][0].shape[1]
    both = np.stack([np.concatenate(x, axis=1) for x in zip(states["f"], states["b"])], axis=1)
    to_share = np.einsum("wh,wth->wt", to_pooled, both)
    to_notice = share * (to_share - (share * to_share).sum(axis=1, keepdims=True))
    out["pool"] = np.einsum("wt,wth->h", to_notice, both)
    to_states = share[:, :, None] * to_pooled[:, None] + to_notice[:, :, None] * weights["pool"]
    for side, part in (("f", slice(0, hidden)), ("b", slice(hidden, None))):
        to = weights[f"to_{side}"]
        to_gates = np.zeros((count, length, 3 * hidden), np.float32)
        out[f"to_{side}"] = np.zeros_like(to)
        carried = np.zeros((count, hidden), np.float32)
        for t, before, past, reset, update, candidate in reversed(steps[side]):
            carried = carried + to_states[:, t, part]
            on_candidate = carried * (1 - update) * (1 - candidate**2)
            on_update = carried * (before - candidate) * update * (1 - update)
            on_reset = on_candidate * past * reset * (1 - reset)
            to_gates[:, t] = np.concatenate((on_reset, on_update, on_candidate), axis=1)
            on_past = np.concatenate((on_reset, on_update, on_candidate * reset), axis=1)
            out[f"to_{side}"] += before.T @ on_past
            carried = carried * update + on_past @ to.T
        to_gates = to_gates.reshape(-1, 3 * hidden)
        out |= {f"in_{side}": flat.T @ to_gates, f"start_{side}": to_gates.sum(axis=0)}
    return out


class Adam:
    """Adaptive gradient steps on a dictionary of weights, in place."""

    def __init__(self, weights: dict, rate: float):
        self.rate, self.count = rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, weights: dict, slopes: dict) -> None:
        self.count += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.count) / (1 - 0.9**self.count)
        for k, slope in slopes.items():
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.001 * (slope**2 - self.square[k])
            weights[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)
