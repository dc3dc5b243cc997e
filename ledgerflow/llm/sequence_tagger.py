"""A character tagger in NumPy: a bidirectional LSTM whose scores feed a linear-chain CRF."""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def initial(n_inputs: int, n_labels: int, hidden: int, rng: np.random.Generator) -> Params:
    """Small random weights; forget gates start open."""
    params = {"out": rng.normal(0, 0.2, (2 * hidden, n_labels)), "out_bias": np.zeros(n_labels),
              "move": np.zeros((n_labels, n_labels)), "start": np.zeros(n_labels)}
    for way in ("ahead", "back"):
        bias = np.zeros(4 * hidden)
        bias[hidden:2 * hidden] = 1
        params |= {f"{way}_in": rng.normal(0, 0.2, (n_inputs, 4 * hidden)),
                   f"{way}_state": rng.normal(0, 0.2, (hidden, 4 * hidden)), f"{way}_bias": bias}
    return params


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(params: Params, way: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time, row, hidden) over ``codes`` (row, time), and what training needs."""
    state = params[f"{way}_state"]
    hidden = state.shape[0]
    h, c = np.zeros((len(codes), hidden)), np.zeros((len(codes), hidden))
    inputs = params[f"{way}_in"] + params[f"{way}_bias"]
    out, kept = [], []
    for t in range(codes.shape[1]):
        z = inputs[codes[:, t]] + h @ state
        gates, new = _sigmoid(z[:, :3 * hidden]), np.tanh(z[:, 3 * hidden:])
        i, f, o = np.split(gates, 3, axis=1)
        was_h, was_c = h, c
        c = f * c + i * new
        squashed = np.tanh(c)
        h = o * squashed
        out.append(h)
        kept.append((was_h, was_c, i, f, o, new, squashed))
    return np.stack(out), kept


def scores(params: Params, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Label scores (time, row, label) of windows of character codes."""
    ahead, kept_ahead = _lstm(params, "ahead", codes)
    back, kept_back = _lstm(params, "back", codes[:, ::-1])
    both = np.concatenate([ahead, back[::-1]], axis=2)
    return both @ params["out"] + params["out_bias"], (both, kept_ahead, kept_back)


def decode(params: Params, codes: np.ndarray) -> np.ndarray:
    """The most likely label sequence (row, time) of each window."""
    emitted, _ = scores(params, codes)
    best = params["start"] + emitted[0]
    came = []
    for t in range(1, len(emitted)):
        total = best[:, :, None] + params["move"]
        came.append(total.argmax(axis=1))
        best = total.max(axis=1) + emitted[t]
    path = [best.argmax(axis=1)]
    for step in reversed(came):
        path.append(step[np.arange(len(codes)), path[-1]])
    return np.stack(path[::-1], axis=1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def loss_and_gradients(params: Params, codes: np.ndarray, labels: np.ndarray) -> tuple[float, Params]:
    """Mean negative log-likelihood of ``labels`` and its gradient for every parameter."""
    emitted, (both, kept_ahead, kept_back) = scores(params, codes)
    steps, n, n_labels = emitted.shape
    move, rows = params["move"], np.arange(n)
    alpha, beta = np.empty_like(emitted), np.zeros_like(emitted)
    alpha[0] = params["start"] + emitted[0]
    for t in range(1, steps):
        alpha[t] = _logsumexp(alpha[t - 1][:, :, None] + move, 1) + emitted[t]
    for t in range(steps - 2, -1, -1):
        beta[t] = _logsumexp(move + (emitted[t + 1] + beta[t + 1])[:, None, :], 2)
    total = _logsumexp(alpha[-1], 1)
    d_emitted = np.exp(alpha + beta - total[None, :, None])
    pairs = alpha[:-1, :, :, None] + move + (emitted[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None]
    d_move = np.exp(pairs).sum(axis=(0, 1))
    np.subtract.at(d_move, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    gold = params["start"][labels[:, 0]] + move[labels[:, :-1], labels[:, 1:]].sum(axis=1)
    for t in range(steps):
        gold = gold + emitted[t, rows, labels[:, t]]
        d_emitted[t, rows, labels[:, t]] -= 1
    grads = {"move": d_move, "start": d_emitted[0].sum(axis=0), "out_bias": d_emitted.sum(axis=(0, 1)),
             "out": np.tensordot(both, d_emitted, axes=([0, 1], [0, 1]))}
    d_both = d_emitted @ params["out"].T
    hidden = both.shape[2] // 2
    grads |= _lstm_gradients(params, "ahead", codes, kept_ahead, d_both[:, :, :hidden])
    grads |= _lstm_gradients(params, "back", codes[:, ::-1], kept_back, d_both[::-1, :, hidden:])
    return float((total - gold).mean()), {k: g / n for k, g in grads.items()}


def _lstm_gradients(params: Params, way: str, codes: np.ndarray, kept: list, d_out: np.ndarray) -> Params:
    state = params[f"{way}_state"]
    d_all = []
    d_h, d_c = np.zeros((len(codes), state.shape[0])), np.zeros((len(codes), state.shape[0]))
    for t in range(len(kept) - 1, -1, -1):
        _, was_c, i, f, o, new, squashed = kept[t]
        d_h = d_h + d_out[t]
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_z = np.concatenate([d_c * new * i * (1 - i), d_c * was_c * f * (1 - f),
                              d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)], axis=1)
        d_all.append(d_z)
        d_h, d_c = d_z @ state.T, d_c * f
    flat = np.concatenate(d_all[::-1])
    before = np.concatenate([step[0] for step in kept])
    d_in = np.zeros_like(params[f"{way}_in"])
    np.add.at(d_in, codes.T.ravel(), flat)
    return {f"{way}_in": d_in, f"{way}_state": before.T @ flat, f"{way}_bias": flat.sum(axis=0)}


def train(codes: np.ndarray, labels: np.ndarray, n_inputs: int, n_labels: int, hidden: int = 16,
          passes: int = 10, batch: int = 64, rate: float = 0.02, seed: int = 5) -> Params:
    """Fit by Adam on labelled windows (row, time); the same input gives the same model."""
    rng = np.random.default_rng(seed)
    params = initial(n_inputs, n_labels, hidden, rng)
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(codes))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            _, grads = loss_and_gradients(params, codes[rows], labels[rows])
            step += 1
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                params[k] = params[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return params
