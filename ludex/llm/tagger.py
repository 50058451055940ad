"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Windows of characters are tagged in batches: 0 is no personal data, 1 and above are kinds.
"""

from __future__ import annotations

import numpy as np

WINDOW, STRIDE = 64, 32
HIDDEN = 12
RATE = 0.1
#: Characters are told apart by class only: digits, letters, and the marks that personal data contain.
MARKS = "@.-+() _\n"
CLASSES = 6 + len(MARKS)


def classes_of(codes: np.ndarray) -> np.ndarray:
    """Character classes of code points; 0 is padding."""
    out = np.full(len(codes), 1, np.int64)
    out[codes >= 128] = 2
    out[(codes >= 97) & (codes <= 122)] = 3
    out[(codes >= 65) & (codes <= 90)] = 4
    out[(codes >= 48) & (codes <= 57)] = 5
    for i, mark in enumerate(MARKS):
        out[codes == ord(mark)] = 6 + i
    return out


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _lstm(p: dict, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states for classes ``x`` (time, direction, batch), and what the gradient needs."""
    h = c = np.zeros((*x.shape[1:], HIDDEN))
    inputs, out, kept = p["in"][np.arange(2)[:, None], x], np.empty((*x.shape, HIDDEN)), []
    for t in range(len(x)):
        z = inputs[t] + h @ p["own"]
        gates, new = _sigmoid(z[..., :3 * HIDDEN]), np.tanh(z[..., 3 * HIDDEN:])
        i, f, o = gates[..., :HIDDEN], gates[..., HIDDEN:2 * HIDDEN], gates[..., 2 * HIDDEN:]
        before, last = c, h
        c = f * c + i * new
        shown = np.tanh(c)
        h = out[t] = o * shown
        kept.append((gates, new, before, shown, last))
    return out, kept


def _lstm_gradient(p: dict, x: np.ndarray, kept: list, d_out: np.ndarray) -> dict:
    dh = dc = np.zeros((*x.shape[1:], HIDDEN))
    steps, back = np.empty((*x.shape, 4 * HIDDEN)), p["own"].transpose(0, 2, 1)
    for t in reversed(range(len(x))):
        gates, new, before, shown, _ = kept[t]
        i, f, o = gates[..., :HIDDEN], gates[..., HIDDEN:2 * HIDDEN], gates[..., 2 * HIDDEN:]
        dh = dh + d_out[t]
        dc = dc + dh * o * (1 - shown * shown)
        dz = steps[t]
        np.concatenate([dc * new, dc * before, dh * shown], -1, out=dz[..., :3 * HIDDEN])
        dz[..., :3 * HIDDEN] *= gates * (1 - gates)
        dz[..., 3 * HIDDEN:] = dc * i * (1 - new * new)
        dh, dc = dz @ back, dc * f
    last = np.array([k[-1] for k in kept])
    seen = (x[..., None] == np.arange(CLASSES)).astype(float)
    return {"in": np.array([seen[:, d].reshape(-1, CLASSES).T @ steps[:, d].reshape(-1, 4 * HIDDEN) for d in range(2)]),
            "own": np.array([last[:, d].reshape(-1, HIDDEN).T @ steps[:, d].reshape(-1, 4 * HIDDEN) for d in range(2)])}


def _crf(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running scores from both ends, and the total, of all tag paths."""
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, len(scores)):
        ahead[t] = scores[t] + _logsumexp(ahead[t - 1][:, :, None] + moves, 1)
    for t in reversed(range(len(scores) - 1)):
        behind[t] = _logsumexp(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    return ahead, behind, _logsumexp(ahead[-1], 1)


def _emissions(p: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Tag scores for classes ``x`` (time, batch), read in both directions."""
    both = np.stack([x, x[::-1]], 1)
    out, kept = _lstm(p, both)
    states = np.concatenate([out[:, 0], out[::-1, 1]], 2)
    return states @ p["out"] + p["bias"], states, both, kept


def gradient(p: dict, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
    """Mean negative log-likelihood of tag paths ``y`` for classes ``x`` (time, batch), and its gradient."""
    steps, batch = x.shape
    scores, states, both, kept = _emissions(p, x)
    ahead, behind, total = _crf(scores, p["moves"])
    rows = np.arange(batch)
    path = sum(scores[t, rows, y[t]].sum() for t in range(steps)) + p["moves"][y[:-1], y[1:]].sum()
    d_scores = np.exp(ahead + behind - total[:, None])
    d_scores[np.arange(steps)[:, None], rows, y] -= 1
    pairs = ahead[:-1, :, :, None] + p["moves"] + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
    grads = {"moves": np.exp(pairs).sum((0, 1))}
    np.subtract.at(grads["moves"], (y[:-1], y[1:]), 1)
    grads["out"], grads["bias"] = np.einsum("tbh,tbk->hk", states, d_scores), d_scores.sum((0, 1))
    d_states = d_scores @ p["out"].T
    grads |= _lstm_gradient(p, both, kept, np.stack([d_states[:, :, :HIDDEN], d_states[::-1, :, HIDDEN:]], 1))
    return float(total.sum() - path) / batch, {k: g / batch for k, g in grads.items()}


def start(kinds: int, rng: np.random.Generator) -> dict:
    p = {"in": rng.normal(0, 0.5, (2, CLASSES, 4 * HIDDEN)), "own": rng.normal(0, 0.3, (2, HIDDEN, 4 * HIDDEN)),
         "out": rng.normal(0, 0.3, (2 * HIDDEN, kinds + 1)), "bias": np.zeros(kinds + 1), "moves": 2 * np.eye(kinds + 1)}
    p["in"][..., HIDDEN:2 * HIDDEN] += 1
    return p


def train(x: np.ndarray, y: np.ndarray, kinds: int, steps: int = 400, batch: int = 16, seed: int = 5) -> dict:
    """Fit windows ``x`` and tags ``y`` (rows of ``WINDOW``) by Adam with a falling rate."""
    rng = np.random.default_rng(seed)
    p = start(kinds, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), batch)
        _, grads = gradient(p, x[rows].T, y[rows].T)
        norm = np.sqrt(sum((g**2).sum() for g in grads.values()))
        rate = RATE * (1 - step / (steps + 1))
        for k, g in grads.items():
            g = g * min(1.0, 5 / (norm + 1e-9))
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            p[k] = p[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return p


def decode(p: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best tag path of each window (rows), and the probability of each of its tags."""
    scores, *_ = _emissions(p, x.T)
    ahead, behind, total = _crf(scores, p["moves"])
    sure = np.exp(ahead + behind - total[:, None])
    best, back = scores[0], []
    for t in range(1, len(scores)):
        ways = best[:, :, None] + p["moves"]
        back.append(ways.argmax(1))
        best = scores[t] + ways.max(1)
    rows = np.arange(len(x))
    path = [best.argmax(1)]
    for b in reversed(back):
        path.append(b[rows, path[-1]])
    tags = np.array(path[::-1])
    return tags.T, sure[np.arange(len(scores))[:, None], rows, tags].T
