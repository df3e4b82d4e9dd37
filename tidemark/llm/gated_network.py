"""A gated recurrent network over word ids with a class-factored output.

Pure numpy, many texts side by side. A word's probability is that of its class
given the state, times that of the word within the class. Groups of rare words
are classes too, but have no weights for single words.
"""

from __future__ import annotations

import numpy as np

STATE = 16
CLASS_SIZE = 32
#: Words that backpropagation reaches back; the state itself runs on.
SPAN = 16
STREAMS = 512

Weights = dict[str, np.ndarray]


def new_network(words: int, groups: int, counts: np.ndarray, seed: int = 11) -> Weights:
    """Starting weights for ``words`` frequent words, a multiple of
    ``CLASS_SIZE``, and ``groups`` groups of rare ones. ``counts`` of all of
    them set the output biases, so the network starts as a unigram model."""
    draw = np.random.default_rng(seed)
    classes = words // CLASS_SIZE
    own = counts[:words].reshape(classes, CLASS_SIZE) + 0.5
    totals = np.append(own.sum(axis=1), counts[words:] + 0.5)
    weights = {
        "input": draw.normal(0, 0.3, (words + groups, 3 * STATE)),
        "state": draw.normal(0, STATE**-0.5, (STATE, 3 * STATE)),
        "class": np.zeros((STATE, classes + groups)),
        "class_bias": np.log(totals / totals.sum()),
        "word": np.zeros((classes, STATE, CLASS_SIZE)),
        "word_bias": np.log(own / own.sum(axis=1, keepdims=True)),
    }
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _advance(w: Weights, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """Next state, and what backpropagation needs."""
    given, own = w["input"][x], h @ w["state"]
    gates = _sigmoid(given[:, : 2 * STATE] + own[:, : 2 * STATE])
    keep, use = gates[:, :STATE], gates[:, STATE:]
    fresh = np.tanh(given[:, 2 * STATE :] + use * own[:, 2 * STATE :])
    return fresh + keep * (h - fresh), keep, use, fresh, own[:, 2 * STATE :]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _outputs(w: Weights, h: np.ndarray, y: np.ndarray, gradient: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each next id ``y`` given its state, and with
    ``gradient`` the derivatives of the summed loss."""
    classes = len(w["word"])
    words = classes * CLASS_SIZE
    group = np.where(y < words, y // CLASS_SIZE, y - words + classes).astype(np.int16)
    # In order of class, so that the words of one class are one piece.
    order = np.argsort(group, kind="stable")
    h, group, member = h[order], group[order], y[order] % CLASS_SIZE
    ends = np.searchsorted(group, np.arange(classes + 1))
    every = np.arange(len(y))
    p = _softmax(h @ w["class"] + w["class_bias"])
    chosen = p[every, group]
    if gradient is not None:
        p[every, group] -= 1
        back = p @ w["class"].T
        gradient["class"] += h.T @ p
        gradient["class_bias"] += p.sum(axis=0)
    for c, a, b in zip(range(classes), ends[:-1], ends[1:]):
        if a == b:
            continue
        own, at = h[a:b], (every[: b - a], member[a:b])
        inner = _softmax(own @ w["word"][c] + w["word_bias"][c])
        chosen[a:b] *= inner[at]
        if gradient is not None:
            inner[at] -= 1
            back[a:b] += inner @ w["word"][c].T
            gradient["word"][c] += own.T @ inner
            gradient["word_bias"][c] += inner.sum(axis=0)
    log_p = np.empty_like(chosen)
    log_p[order] = np.log(chosen + np.float32(1e-30))
    if gradient is None:
        return log_p, None
    unsorted = np.empty_like(back)
    unsorted[order] = back
    return log_p, unsorted


def train(w: Weights, ids: np.ndarray, starts: np.ndarray, rate: float = 0.01) -> Weights:
    """One pass over a run of texts. ``ids`` holds the texts with their ends
    (id 0), and ``starts`` marks first words, where the state begins anew.
    The run is cut into streams that are read side by side; their states carry
    over from span to span."""
    w = {k: v.copy() for k, v in w.items()}
    streams = max(1, min(STREAMS, len(ids) // (4 * SPAN)))
    length = -(-len(ids) // streams)
    fill = length * streams - len(ids)
    # The last stream is filled up with ends, whose loss does not count.
    y = np.append(ids, np.zeros(fill, ids.dtype)).reshape(streams, length)
    new = np.append(starts, np.ones(fill, bool)).reshape(streams, length)
    real = np.append(np.ones(len(ids), bool), np.zeros(fill, bool)).reshape(streams, length)
    x = np.zeros_like(y)
    x[:, 1:] = np.where(new[:, 1:], 0, y[:, :-1])
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    h = np.zeros((streams, STATE), np.float32)
    for step, at in enumerate(range(0, length, SPAN), 1):
        trail, states = [], []
        for t in range(at, min(at + SPAN, length)):
            h = np.where(new[:, t, None], np.float32(0), h)
            before = h
            h, *parts = _advance(w, x[:, t], h)
            trail.append((before, *parts))
            states.append(h)
        gradient = {k: np.zeros_like(v) for k, v in w.items()}
        span = slice(at, at + len(states))
        counted = real[:, span].T.reshape(-1)
        flat = np.concatenate(states)
        back = np.zeros_like(flat)
        back[counted] = _outputs(w, flat[counted], y[:, span].T.reshape(-1)[counted], gradient)[1]
        back = back.reshape(len(states), streams, STATE)
        carried = np.zeros((streams, STATE), np.float32)
        given = np.zeros((len(states), streams, 3 * STATE), np.float32)
        for t in range(len(states) - 1, -1, -1):
            before, keep, use, fresh, own = trail[t]
            d = back[t] + carried
            d_fresh = d * (1 - keep) * (1 - fresh * fresh)
            given[t, :, :STATE] = d * (before - fresh) * keep * (1 - keep)
            given[t, :, STATE : 2 * STATE] = d_fresh * own * use * (1 - use)
            given[t, :, 2 * STATE :] = d_fresh
            through = given[t].copy()
            through[:, 2 * STATE :] *= use
            gradient["state"] += before.T @ through
            carried = np.where(new[:, at + t, None], np.float32(0), d * keep + through @ w["state"].T)
        read = x[:, span].T.reshape(-1).astype(np.int16)
        order = np.argsort(read, kind="stable")
        found, heads = np.unique(read[order], return_index=True)
        gradient["input"][found] = np.add.reduceat(given.reshape(-1, 3 * STATE)[order], heads)
        for k, g in gradient.items():
            g /= max(1, counted.sum())
            mean, square = moments[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            correction = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            w[k] -= np.float32(rate * correction) * mean / (np.sqrt(square) + np.float32(1e-6))
    return w


def log_likelihood(w: Weights, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Natural log probability of each text. ``ids`` holds the texts one after
    another, each with its end, ``counts`` their lengths, at least 1. All texts
    advance together; the state of each carries over from span to span."""
    order = np.argsort(-counts, kind="stable")
    sizes, starts = counts[order], (np.cumsum(counts) - counts)[order]
    total = np.zeros(len(counts))
    h = np.zeros((len(counts), STATE), np.float32)
    x = np.zeros(len(counts), np.int64)
    states, targets, owners, held = [], [], [], 0
    for t in range(int(sizes.max(initial=0))):
        n = int(np.searchsorted(-sizes, -t, "left"))
        h = _advance(w, x[:n], h[:n])[0]
        x = ids[starts[:n] + t]
        states.append(h)
        targets.append(x)
        owners.append(order[:n])
        held += n
        if held >= 10_000 or t + 1 == sizes[0]:
            log_p, _ = _outputs(w, np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(owners), log_p, len(counts))
            states, targets, owners, held = [], [], [], 0
    return total
