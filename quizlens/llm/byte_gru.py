"""A small bidirectional gated recurrent network over bytes, in numpy.

Texts are cut into windows of equal length, and all windows of a batch step
through the network together.  Arrays are laid out (units, windows).
"""

from __future__ import annotations

import numpy as np

EMBED, UNITS = 4, 6
WINDOW = 96

# Letters are the bytes that say something about the language: A to Z in
# either case and every byte of a character beyond ASCII.
LETTER = np.zeros(256, np.float32)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def new_model(classes: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Random weights.  Each direction has update, reset and candidate gates (``f_`` forward, ``b_`` backward)."""
    rng = np.random.default_rng(seed)
    model = {"embed": rng.normal(0, 0.5, (EMBED, 256))}
    for side in ("f_", "b_"):
        model[side + "x"] = rng.normal(0, 0.5, (3 * UNITS, EMBED))
        model[side + "h"] = rng.normal(0, 0.4, (3 * UNITS, UNITS))
        model[side + "bias"] = np.zeros((3 * UNITS, 1))
        model[side + "out"] = rng.normal(0, 0.3, (classes, UNITS))
    model["bias"] = np.zeros((classes, 1))
    return {k: v.astype(np.float32) for k, v in model.items()}


def sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def softmax(scores: np.ndarray, axis: int) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return scores / scores.sum(axis=axis, keepdims=True)


def _order(side: str, steps: int):
    return range(steps) if side == "f_" else range(steps - 1, -1, -1)


def gradients(model: dict[str, np.ndarray], windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy of the label at every letter, and its gradient by backpropagation through time.

    ``windows`` is (positions, windows) of bytes, ``labels`` one class per window.
    """
    steps, n = windows.shape
    u = UNITS
    weight = LETTER[windows]
    weight = weight / max(1.0, weight.sum())
    trace, scores = {}, np.repeat(model["bias"][None], steps, 0) + np.zeros((steps, 1, n), np.float32)
    for side in ("f_", "b_"):
        h, kept = np.zeros((u, n), np.float32), {}
        for t in _order(side, steps):
            x = model["embed"][:, windows[t]]
            a, b = model[side + "x"] @ x + model[side + "bias"], model[side + "h"] @ h
            z, r = sigmoid(a[:u] + b[:u]), sigmoid(a[u:2 * u] + b[u:2 * u])
            c = np.tanh(a[2 * u:] + r * b[2 * u:])
            kept[t] = x, h, z, r, c, b[2 * u:]
            h = c + z * (h - c)
            scores[t] += model[side + "out"] @ h
        trace[side] = kept
    chance = softmax(scores, 1)
    own = chance[:, labels, np.arange(n)]
    loss = float(-(weight * np.log(own + 1e-12)).sum())
    slope = chance
    slope[:, labels, np.arange(n)] -= 1
    slope *= weight[:, None]
    grad = {k: np.zeros_like(v) for k, v in model.items()}
    grad["bias"] = slope.sum(axis=(0, 2))[:, None]
    by_byte = np.zeros((256, EMBED), np.float32)
    for side in ("f_", "b_"):
        back = np.zeros((u, n), np.float32)
        for t in reversed(_order(side, steps)):
            x, h, z, r, c, bc = trace[side][t]
            new = c + z * (h - c)
            grad[side + "out"] += slope[t] @ new.T
            back = back + model[side + "out"].T @ slope[t]
            dc = back * (1 - z) * (1 - c * c)
            dz = back * (h - c) * z * (1 - z)
            dr = dc * bc * r * (1 - r)
            da = np.concatenate([dz, dr, dc])
            db = np.concatenate([dz, dr, dc * r])
            grad[side + "x"] += da @ x.T
            grad[side + "bias"] += da.sum(axis=1, keepdims=True)
            grad[side + "h"] += db @ h.T
            np.add.at(by_byte, windows[t], (model[side + "x"].T @ da).T)
            back = back * z + model[side + "h"].T @ db
    grad["embed"] = by_byte.T
    return loss, grad


def train(windows: np.ndarray, labels: np.ndarray, classes: int, rounds: int = 400, batch: int = 192,
          rate: float = 0.03, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit a model to labelled ``windows`` (rows of bytes) with Adam and a falling step size."""
    rng, model = np.random.default_rng(seed), new_model(classes, seed)
    first = {k: np.zeros_like(v) for k, v in model.items()}
    second = {k: np.zeros_like(v) for k, v in model.items()}
    for i in range(1, rounds + 1):
        chosen = rng.integers(0, len(windows), batch)
        _, grad = gradients(model, np.ascontiguousarray(windows[chosen].T), labels[chosen])
        size = np.sqrt(sum(float((g * g).sum()) for g in grad.values()))
        step = rate * (1 - 0.9 * i / rounds)
        for k, g in grad.items():
            g = g / max(1.0, size)
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            model[k] -= step * (first[k] / (1 - 0.9 ** i)) / (np.sqrt(second[k] / (1 - 0.99 ** i)) + 1e-6)
    return model


def position_chances(model: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Chance of every class at every position: (positions, classes, windows).

    One product per step covers both parts of all gates; the factors of the
    logistic function are folded into the weights.
    """
    steps, n = windows.shape
    u = UNITS
    scores = np.empty((steps, len(model["bias"]), n), np.float32)
    scores[:] = model["bias"]
    for side in ("f_", "b_"):
        gates = np.zeros((4 * u, EMBED + u + 1), np.float32)
        gates[:3 * u, :EMBED] = model[side + "x"]
        gates[:3 * u, -1:] = model[side + "bias"]
        gates[:2 * u, EMBED:-1] = model[side + "h"][:2 * u]
        gates[3 * u:, EMBED:-1] = model[side + "h"][2 * u:]
        gates[:2 * u] *= 0.5
        gates[3 * u:] *= 0.5
        state = np.zeros((EMBED + u + 1, n), np.float32)
        state[-1] = 1
        h, out, a, part = state[EMBED:-1], model[side + "out"], np.empty((4 * u, n), np.float32), np.empty((len(scores[0]), n), np.float32)
        embed = np.ascontiguousarray(model["embed"])
        z, r, c, b = a[:u], a[u:2 * u], a[2 * u:3 * u], a[3 * u:]
        for t in _order(side, steps):
            np.take(embed, windows[t], axis=1, out=state[:EMBED], mode="clip")
            np.matmul(gates, state, out=a)
            np.tanh(a[:2 * u], out=a[:2 * u])
            r += 1
            b *= r
            c += b
            np.tanh(c, out=c)
            z += 1
            z *= 0.5
            h -= c
            h *= z
            h += c
            np.matmul(out, h, out=part)
            scores[t] += part
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def pooled(model: dict[str, np.ndarray], texts: list[bytes], window: int = WINDOW, at_once: int = 1024) -> np.ndarray:
    """Mean chance of every class over the letters of each whole text: (texts, classes).

    Texts without letters have zeros.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    cuts = -(-lengths // window)
    flat = np.zeros(int(cuts.sum()) * window, np.uint8)
    starts = (np.cumsum(cuts) - cuts) * window
    for start, text in zip(starts, texts):
        flat[start:start + len(text)] = np.frombuffer(text, np.uint8)
    owner = np.repeat(np.arange(len(texts)), cuts)
    sums = np.zeros((len(texts), len(model["bias"])))
    rows = flat.reshape(-1, window)
    for start in range(0, len(rows), at_once):
        windows = np.ascontiguousarray(rows[start:start + at_once].T).astype(np.intp)
        chances = position_chances(model, windows)
        chances *= LETTER[windows][:, None]
        np.add.at(sums, owner[start:start + at_once], chances.sum(axis=0).T)
    total = sums.sum(axis=1, keepdims=True)
    return sums / np.where(total > 0, total, 1)
