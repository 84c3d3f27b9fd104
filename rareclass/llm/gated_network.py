"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Input is a batch of windows of word vectors. Each direction reads the window; an attention
layer weighs the states of both, and a logistic unit scores the weighted mean.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


def new_params(rng: np.random.Generator, inputs: int, hidden: int) -> Params:
    scaled = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    return {"input": scaled(inputs, 6 * hidden), "bias": np.zeros(6 * hidden, np.float32),
            "left": scaled(hidden, 3 * hidden), "right": scaled(hidden, 3 * hidden),
            "attend": scaled(2 * hidden), "out": scaled(2 * hidden), "shift": np.zeros(1, np.float32)}


def _read(projected, words: np.ndarray, there: np.ndarray, state_weights: np.ndarray, steps: range, keep: bool):
    """States of one direction after each step; ``projected[words]`` are its gate inputs."""
    size = state_weights.shape[0]
    h = np.zeros((len(words), size), np.float32)
    states, caches = np.empty((len(words), words.shape[1], size), np.float32), []
    for t in steps:
        x, u = projected[words[:, t]], h @ state_weights
        gates = _sigmoid(x[:, :2 * size] + u[:, :2 * size])
        z, r = gates[:, :size], gates[:, size:]
        new = np.tanh(x[:, 2 * size:] + r * u[:, 2 * size:])
        on = there[:, t, None]
        if keep:
            caches.append((t, h, z, r, new, u[:, 2 * size:]))
        h = h + on * (1 - z) * (new - h)
        states[:, t] = h
    return states, caches


def forward(params: Params, projected: np.ndarray, words: np.ndarray, there: np.ndarray, keep: bool = False):
    """Scores (before the logistic) of windows of word numbers; ``there`` is 0 for padding."""
    half = projected.shape[1] // 2
    order = range(words.shape[1])
    left, cache_l = _read(projected[:, :half], words, there, params["left"], order, keep)
    right, cache_r = _read(projected[:, half:], words, there, params["right"], order[::-1], keep)
    both = np.concatenate([left, right], 2)
    weight = both @ params["attend"] + (there - 1) * 1e9
    weight = np.exp(weight - weight.max(1, keepdims=True))
    weight /= weight.sum(1, keepdims=True)
    pooled = np.einsum("bt,bth->bh", weight, both)
    return pooled @ params["out"] + params["shift"][0], (both, weight, pooled, cache_l, cache_r)


def _read_back(caches, d_states, there, state_weights, d_projected):
    size = state_weights.shape[0]
    carried, d_weights = np.zeros_like(d_states[:, 0]), np.zeros_like(state_weights)
    for t, h, z, r, new, u_new in reversed(caches):
        d = carried + d_states[:, t]
        on = there[:, t, None]
        d_new = d * on * (1 - z) * (1 - new * new)
        d_z = -d * on * (new - h) * z * (1 - z)
        d_r = d_new * u_new * r * (1 - r)
        d_projected[:, t] = np.concatenate([d_z, d_r, d_new], 1)
        d_u = np.concatenate([d_z, d_r, d_new * r], 1)
        d_weights += h.T @ d_u
        carried = d * (1 - on * (1 - z)) + d_u @ state_weights.T
    return d_weights


def gradients(params: Params, vectors: np.ndarray, words: np.ndarray, there: np.ndarray, label: np.ndarray,
              weight: np.ndarray) -> tuple[Params, np.ndarray]:
    """Gradients of the weighted logistic loss by parameter and by word vector."""
    projected = vectors @ params["input"] + params["bias"]
    score, (both, share, pooled, cache_l, cache_r) = forward(params, projected, words, there, True)
    d = ((_sigmoid(score) - label) * weight / weight.sum()).astype(np.float32)
    out = {"out": pooled.T @ d, "shift": np.array([d.sum()], np.float32)}
    d_pooled = d[:, None] * params["out"]
    d_share = np.einsum("bh,bth->bt", d_pooled, both)
    d_attend = share * (d_share - (d_share * share).sum(1, keepdims=True))
    out["attend"] = np.einsum("bt,bth->h", d_attend, both)
    d_both = share[:, :, None] * d_pooled[:, None] + d_attend[:, :, None] * params["attend"]
    size = both.shape[2] // 2
    d_projected = np.empty((*words.shape, projected.shape[1]), np.float32)
    out["left"] = _read_back(cache_l, d_both[:, :, :size], there, params["left"], d_projected[:, :, :3 * size])
    out["right"] = _read_back(cache_r, d_both[:, :, size:], there, params["right"], d_projected[:, :, 3 * size:])
    flat = d_projected.reshape(-1, projected.shape[1])
    d_words = np.zeros_like(projected)
    order = np.argsort(words.ravel(), kind="stable")
    number = words.ravel()[order]
    first = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
    d_words[number[first]] = np.add.reduceat(flat[order], first)
    out["input"], out["bias"] = vectors.T @ d_words, d_words.sum(0)
    return out, d_words @ params["input"].T


class Adam:
    """Step sizes by running moments of each parameter's gradient."""

    def __init__(self, params: Params, rate: float):
        self.rate, self.step = rate, 0
        self.first = {k: np.zeros_like(v) for k, v in params.items()}
        self.second = {k: np.zeros_like(v) for k, v in params.items()}

    def update(self, params: Params, grads: Params) -> None:
        self.step += 1
        for k, g in grads.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.001 * (g * g - self.second[k])
            scale = np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
            params[k] -= self.rate * scale * self.first[k] / (np.sqrt(self.second[k]) + 1e-8)

    def update_rows(self, table: np.ndarray, rows: np.ndarray, grad: np.ndarray) -> None:
        """As ``update``, for some rows of a table kept under the name ``rows``."""
        self.step += 1
        first, second = self.first["rows"], self.second["rows"]
        first[rows] += 0.1 * (grad - first[rows])
        second[rows] += 0.001 * (grad * grad - second[rows])
        scale = np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
        table[rows] -= self.rate * scale * first[rows] / (np.sqrt(second[rows]) + 1e-8)
