"""A gated recurrent language model: its network, gradients and training, in numpy.

The output is factored by class: first the class of the next word, then the word
within it. Frequent words have classes of 32 with a softmax of their own. All
other words fall into 64 shapes by their last letters; within a shape, a word's
probability follows its count in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np

HEAD, MEMBERS, SHAPES, HIDDEN = 1024, 32, 64, 24
CLASSES = HEAD // MEMBERS + SHAPES
START = HEAD + SHAPES  # the symbol before a document's first word
WINDOW = 32
PIECE = 1024  # words whose class scores stay in a core's cache
Weights = dict[str, np.ndarray]


def new_weights(seed: int = 1) -> Weights:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, by=0.1: rng.normal(0, by, shape).astype(np.float32)
    return {"x": draw(START + 1, 3 * HIDDEN), "u": draw(HIDDEN, 3 * HIDDEN, by=0.2), "c": draw(HIDDEN, CLASSES), "cb": draw(CLASSES, by=0), "w": draw(HEAD, HIDDEN), "wb": draw(HEAD, by=0)}


def to_bytes(weights: Weights) -> bytes:
    return b"".join(weights[k].tobytes() for k in sorted(weights))


def from_bytes(data: bytes) -> Weights:
    flat, out, at = np.frombuffer(data, dtype=np.float32), {}, 0
    for k, v in sorted(new_weights().items()):
        out[k] = flat[at : at + v.size].reshape(v.shape).copy()
        at += v.size
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(w: Weights, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state for inputs ``x`` (their weights); and what the gradient needs.

    States, inputs and gradients have a column for each text, so that each gate is one piece of memory.
    """
    u = w["u"].T @ h
    gates = sigmoid(x[: 2 * HIDDEN] + u[: 2 * HIDDEN])
    z, r, un = gates[:HIDDEN], gates[HIDDEN:], u[2 * HIDDEN :]
    new = np.tanh(x[2 * HIDDEN :] + r * un)
    return new + z * (h - new), z, r, new, un


def _exp(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """In place, exp of each column less its greatest value; that value, and the column's sum."""
    top = x.max(axis=0)
    x -= top
    np.exp(x, out=x)
    return x, top, np.ones(len(x), dtype=x.dtype) @ x


def class_of(word: np.ndarray) -> np.ndarray:
    return np.where(word < HEAD, word // MEMBERS, word - HEAD + HEAD // MEMBERS)


def by_class(word: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """An order of words by class; their classes in it; (class, from, to) for those with members."""
    kind = class_of(word)
    order = np.argsort(kind.astype(np.int16), kind="stable")
    kind = kind[order]
    cuts = np.searchsorted(kind, np.arange(HEAD // MEMBERS + 1))
    return order, kind, [(k, cuts[k], cuts[k + 1]) for k in np.flatnonzero(np.diff(cuts))]


def log_chance(w: Weights, h: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Natural log probability of each next word or shape after states ``h``."""
    order, kind, classes = by_class(word)
    h, word, at = h.take(order, axis=1), word[order], np.arange(len(word))
    chance = np.empty(len(word), dtype=h.dtype)
    for a in range(0, len(word), PIECE):
        logits = w["c"].T @ h[:, a : a + PIECE] + w["cb"][:, None]
        own = logits[kind[a : a + PIECE], at[: logits.shape[1]]]
        _, top, total = _exp(logits)
        chance[a : a + PIECE] = own - top - np.log(total)
    for k, a, b in classes:
        members = slice(k * MEMBERS, (k + 1) * MEMBERS)
        inner = w["w"][members] @ h[:, a:b] + w["wb"][members, None]
        own = inner[word[a:b] - k * MEMBERS, at[: b - a]]
        _, top, total = _exp(inner)
        chance[a:b] += own - top - np.log(total)
    out = np.empty_like(chance)
    out[order] = chance
    return out


def gradient(w: Weights, words: np.ndarray, h: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradient of the mean loss over ``words`` (texts by time, -1 after the end), and the last state.

    words[:, 0] is the symbol before the first to predict. Backpropagation stops at
    the given state.
    """
    n, last = len(words), words.shape[1] - 1
    g, kept = {k: np.zeros_like(v) for k, v in w.items()}, []
    inputs = np.maximum(words[:, :last], 0).T
    weights, states = np.ascontiguousarray(w["x"].T), np.empty((HIDDEN, last + 1, n), dtype=np.float32)
    states[:, 0] = h
    for t in range(last):
        h, *more = step(w, weights.take(inputs[t], axis=1), h)
        kept.append(more)
        states[:, t + 1] = h

    target = words[:, 1:].T.ravel()
    use = np.flatnonzero(target >= 0)
    order, kind, classes = by_class(target[use])
    use = use[order]
    target, hs, at = target[use], states[:, 1:].reshape(HIDDEN, -1).take(use, axis=1), np.arange(len(use))
    share = np.float32(1 / max(1, len(use)))
    dh = np.empty_like(hs)
    for a in range(0, len(use), PIECE):
        part = hs[:, a : a + PIECE]
        d, _, total = _exp(w["c"].T @ part + w["cb"][:, None])
        d *= share / total
        d[kind[a : a + PIECE], at[: d.shape[1]]] -= share
        g["c"] += part @ d.T
        g["cb"] += d.sum(axis=1)
        dh[:, a : a + PIECE] = w["c"] @ d
    for k, a, b in classes:
        members = slice(k * MEMBERS, (k + 1) * MEMBERS)
        d, _, total = _exp(w["w"][members] @ hs[:, a:b] + w["wb"][members, None])
        d *= share / total
        d[target[a:b] - k * MEMBERS, at[: b - a]] -= share
        g["w"][members], g["wb"][members] = d @ hs[:, a:b].T, d.sum(axis=1)
        dh[:, a:b] += w["w"][members].T @ d
    outer = np.zeros((HIDDEN, last * n), dtype=np.float32)
    outer[:, use] = dh

    back, outer = np.zeros((HIDDEN, n), dtype=np.float32), outer.reshape(HIDDEN, last, n)
    dx, du = (np.empty((3 * HIDDEN, last, n), dtype=np.float32) for _ in range(2))
    for t in reversed(range(last)):
        z, r, new, un = kept[t]
        back += outer[:, t]
        dnew = back * (1 - z) * (1 - new * new)
        dx[:HIDDEN, t] = back * (states[:, t] - new) * z * (1 - z)
        dx[HIDDEN : 2 * HIDDEN, t] = dnew * un * r * (1 - r)
        dx[2 * HIDDEN :, t] = dnew
        du[: 2 * HIDDEN, t] = dx[: 2 * HIDDEN, t]
        du[2 * HIDDEN :, t] = dnew * r
        back = back * z + w["u"] @ du[:, t]
    g["u"] = states[:, :last].reshape(HIDDEN, -1) @ du.reshape(3 * HIDDEN, -1).T
    order = np.argsort(inputs.ravel().astype(np.int16), kind="stable")
    symbols, first = np.unique(inputs.ravel()[order], return_index=True)
    g["x"][symbols] = np.add.reduceat(dx.reshape(3 * HIDDEN, -1).take(order, axis=1), first, axis=1).T
    return g, h


class Trainer:
    """Adam on truncated windows; the state runs on from one window of a text to the next."""

    def __init__(self, weights: Weights, rate: float = 0.01):
        self.w, self.rate, self.steps = weights, rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def learn(self, texts: list[np.ndarray]) -> None:
        """One pass over texts (their words, without the start)."""
        longest = max(map(len, texts))
        words = np.full((len(texts), longest + 1), -1)
        words[:, 0] = START
        for row, text in zip(words, texts, strict=True):
            row[1 : len(text) + 1] = text
        h = np.zeros((HIDDEN, len(texts)), dtype=np.float32)
        for at in range(0, longest, WINDOW):
            part = words[:, at : at + WINDOW + 1]
            on = part[:, 1] >= 0
            g, h[:, on] = gradient(self.w, part[on], h[:, on])
            self._move(g)

    def learn_whole(self, texts: Iterator[np.ndarray], together: int = 256) -> int:
        """One pass over every word of ``texts``, in order; returns how many there were.

        The next text takes the place of one that ends, so long texts do not run alone.
        """
        running, h, n = [], np.zeros((HIDDEN, 0), dtype=np.float32), 0
        while True:
            new = [np.append(START, text) for text in islice(texts, together - len(running))]
            running += new
            if not running:
                return n
            h = np.concatenate([h, np.zeros((HIDDEN, len(new)), dtype=np.float32)], axis=1)
            words = np.full((len(running), WINDOW + 1), -1)
            for row, text in zip(words, running, strict=True):
                row[: len(text)] = text[: WINDOW + 1]
            n += int((words[:, 1:] >= 0).sum())
            g, h = gradient(self.w, words, h)
            self._move(g)
            on = [len(text) > WINDOW + 1 for text in running]
            running, h = [text[WINDOW:] for text, more in zip(running, on, strict=True) if more], h[:, on]

    def _move(self, g: Weights) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for k, v in g.items():
            self.mean[k] += 0.1 * (v - self.mean[k])
            self.square[k] += 0.01 * (v * v - self.square[k])
            self.w[k] -= np.float32(rate) * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)


def score(w: Weights, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log probability of every word of texts that begin at ``first`` (with the end at last).

    All texts advance together; each keeps its state to its end. Words are looked up
    many at a time, also where only a few long texts are left.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = first[:-1][order], sizes[order]
    out, longest = np.zeros(len(words)), int(sizes.max(initial=0))
    running = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts longer than each place
    weights = np.ascontiguousarray(w["x"].T)
    h, previous = np.zeros((HIDDEN, len(sizes)), dtype=np.float32), np.full(len(sizes), START)
    states, places, held = [], [], 0
    for t, n in enumerate(running):
        h = step(w, weights.take(previous[:n], axis=1), h[:, :n])[0]
        states.append(h)
        places.append(start[:n] + t)
        previous = words[places[-1]]
        held += n
        if held >= 4 * PIECE or t == longest - 1:
            at = np.concatenate(places)
            out[at] = log_chance(w, np.concatenate(states, axis=1), words[at])
            states, places, held = [], [], 0
    return out
