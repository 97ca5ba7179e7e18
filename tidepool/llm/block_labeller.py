"""A small bidirectional LSTM in numpy that labels the blocks of a page as article or not.

A block comes as hashed numbers of its tag path, hashed numbers of its words, and a few
measures. Both directions read all blocks of a page before any of them is labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PATHS, WORDS, MEASURES = 2048, 4096, 5
WIDTH, HIDDEN = 12, 16


@dataclass(frozen=True)
class Block:
    text: str
    paths: tuple[int, ...]
    words: tuple[int, ...]
    measures: tuple[float, ...]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    inputs = 2 * WIDTH + MEASURES
    weights = {"paths": rng.normal(0, 0.1, (PATHS, WIDTH)), "words": rng.normal(0, 0.02, (WORDS, WIDTH))}
    for way in ("ahead", "back"):
        weights[way] = rng.normal(0, 0.2, (inputs + HIDDEN + 1, 4 * HIDDEN))
        weights[way][-1, HIDDEN:2 * HIDDEN] = 1  # remember at first
    weights["out"] = rng.normal(0, 0.2, 2 * HIDDEN + 1)
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _bags(numbers: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and the bag that each belongs to."""
    sizes = [len(n) for n in numbers]
    flat = np.fromiter((x for n in numbers for x in n), np.int64, sum(sizes))
    return flat, np.repeat(np.arange(len(numbers)), sizes)


def _mean_vectors(table: np.ndarray, flat: np.ndarray, bag: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.maximum(np.bincount(bag, minlength=count), 1).astype(np.float32)
    total = np.zeros((count, table.shape[1]), np.float32)
    starts = np.flatnonzero(np.diff(bag, prepend=-1))
    if len(flat):
        total[bag[starts]] = np.add.reduceat(table[flat], starts)
    return total / sizes[:, None], sizes


def _lstm(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Outputs for x (steps, pages, inputs), and what learning needs of each step."""
    steps, pages, inputs = x.shape
    h = c = np.zeros((pages, HIDDEN), np.float32)
    ahead = x @ w[:inputs] + w[-1]
    out, seen = np.empty((steps, pages, HIDDEN), np.float32), []
    for t in range(steps):
        gates = ahead[t] + h @ w[inputs:-1]
        i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        before, c = (h, c), f * c + i * g
        tanh_c = np.tanh(c)
        h = o * tanh_c
        out[t] = h
        seen.append((*before, i, f, o, g, tanh_c))
    return out, seen


def _lstm_slope(x: np.ndarray, w: np.ndarray, seen: list[tuple], d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps, pages, inputs = x.shape
    d_gates = np.empty((steps, pages, 4 * HIDDEN), np.float32)
    dh = dc = np.zeros((pages, HIDDEN), np.float32)
    d_w = np.zeros_like(w)
    for t in reversed(range(steps)):
        h, c, i, f, o, g, tanh_c = seen[t]
        dh = dh + d_out[t]
        dc = dc + dh * o * (1 - tanh_c ** 2)
        d_gates[t] = np.hstack([
            dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g ** 2),
        ])
        d_w[inputs:-1] += h.T @ d_gates[t]
        dh, dc = d_gates[t] @ w[inputs:-1].T, dc * f
    d_w[:inputs] = np.tensordot(x, d_gates, ((0, 1), (0, 1)))
    d_w[-1] = d_gates.sum((0, 1))
    return d_gates @ w[:inputs].T, d_w


class _Batch:
    """Pages side by side: what the network makes of them, and how to learn from it."""

    def __init__(self, pages: list[list[Block]], weights: dict[str, np.ndarray]):
        self.weights, blocks = weights, [b for page in pages for b in page]
        lengths = np.array([len(p) for p in pages])
        self.page = np.repeat(np.arange(len(pages)), lengths)
        self.step = np.arange(len(blocks)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.mirror = np.repeat(lengths, lengths) - 1 - self.step
        self.paths, self.words = _bags([b.paths for b in blocks]), _bags([b.words for b in blocks])
        path, self.path_sizes = _mean_vectors(weights["paths"], *self.paths, len(blocks))
        word, self.word_sizes = _mean_vectors(weights["words"], *self.words, len(blocks))
        measures = np.array([b.measures for b in blocks], np.float32).reshape(-1, MEASURES)
        # Sums of path vectors: a telling name weighs the same however deep the path is.
        x = np.hstack([path * self.path_sizes[:, None], word, measures])
        self.x, self.seen, outputs = {}, {}, []
        for way, place in (("ahead", self.step), ("back", self.mirror)):
            padded = np.zeros((lengths.max(initial=0), len(pages), x.shape[1]), np.float32)
            padded[place, self.page] = x
            out, self.seen[way] = _lstm(padded, weights[way])
            self.x[way] = padded
            outputs.append(out[place, self.page])
        self.top = np.hstack([*outputs, np.ones((len(blocks), 1), np.float32)])
        self.chance = _sigmoid(self.top @ weights["out"])

    def slopes(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        error = (self.chance - labels) / max(len(labels), 1)
        found = {"out": self.top.T @ error}
        d_x = 0
        for n, (way, place) in enumerate((("ahead", self.step), ("back", self.mirror))):
            d_out = np.zeros((*self.x[way].shape[:2], HIDDEN), np.float32)
            d_out[place, self.page] = np.outer(error, self.weights["out"][n * HIDDEN:(n + 1) * HIDDEN])
            d_padded, found[way] = _lstm_slope(self.x[way], self.weights[way], self.seen[way], d_out)
            d_x = d_x + d_padded[place, self.page]
        for name, (flat, bag), scale, first in (
            ("paths", self.paths, 1, 0), ("words", self.words, self.word_sizes[:, None], WIDTH),
        ):
            found[name] = np.zeros_like(self.weights[name])
            np.add.at(found[name], flat, (d_x[:, first:first + WIDTH] / scale)[bag])
        return found


def chances(pages: list[list[Block]], weights: dict[str, np.ndarray], room: int = 1 << 16) -> list[np.ndarray]:
    """For each page, how likely each of its blocks is part of the article.

    Pages of similar length are read together, up to `room` blocks with padding at a time.
    """
    found: list[np.ndarray] = [np.zeros(0)] * len(pages)
    order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
    while order:
        longest = len(pages[order[-1]])
        taken = order[-max(1, room // longest):]
        del order[-len(taken):]
        chance = _Batch([pages[i] for i in taken], weights).chance
        ends = np.cumsum([len(pages[i]) for i in taken])
        for i, part in zip(taken, np.split(chance, ends[:-1])):
            found[i] = part
    return found


def fit(
    pages: list[list[Block]], labels: list[list[int]], passes: int = 6, size: int = 16, rate: float = 0.01,
    fading: float = 0.01, seed: int = 7,
) -> dict[str, np.ndarray]:
    """Learn from labelled pages with Adam, a few pages at a time."""
    rng, weights = np.random.default_rng(seed), new_weights(seed)
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    steps = 0
    # Pages of similar length are learnt together, as the longest sets the number of steps.
    order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
    groups = [order[at:at + size] for at in range(0, len(order), size)]
    for done in range(passes):
        for group in rng.permutation(len(groups)):
            taken = groups[group]
            truth = np.array([y for i in taken for y in labels[i]], np.float32)
            slopes = _Batch([pages[i] for i in taken], weights).slopes(truth)
            steps += 1
            for name, slope in slopes.items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope ** 2 - square[name])
                moved = mean[name] / (1 - 0.9 ** steps) / (np.sqrt(square[name] / (1 - 0.99 ** steps)) + 1e-6)
                weights[name] -= rate * (1 - done / passes) * moved
            # Words that tell nothing fade.
            weights["words"] *= 1 - fading
    return weights
