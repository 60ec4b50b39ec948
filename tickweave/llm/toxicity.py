"""Toxicity classifier: a bidirectional gated recurrent network with attention over overlapping windows of words.

A word enters as the vector of its spelling in the vocabulary and the mean vector of its character trigrams.  A text is
as toxic as its worst window.  The network is trained with numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
WINDOW, STEP = 24, 16
WORD_SIZE, CHAR_SIZE, HIDDEN, TRIGRAMS = 8, 8, 8, 4096
KNOWN_WORDS = 300_000  # inputs of so many words are kept in a worker


def windows(n: int) -> np.ndarray:
    """First words of overlapping windows that cover ``n`` words."""
    starts = np.arange(0, max(1, n - WINDOW + STEP), STEP)
    return np.unique(np.minimum(starts, max(0, n - WINDOW)))


def trigrams(word: str) -> list[int]:
    marked = f"<{word}>"
    return [zlib.crc32(marked[i:i + 3].encode()) % TRIGRAMS for i in range(max(1, len(marked) - 2))]


class Spelling:
    """The trigrams of a list of words, in one array."""

    def __init__(self, words: list[str]):
        grams = [trigrams(x) for x in words]
        self.counts = np.array([len(x) for x in grams])
        self.starts = np.cumsum(self.counts) - self.counts
        self.grams = np.fromiter((g for x in grams for g in x), np.int64, int(self.counts.sum()))

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The trigrams of some words one after another, where each word's begin, and how many each has."""
        counts = self.counts[rows]
        starts = np.cumsum(counts) - counts
        return self.grams[np.repeat(self.starts[rows] - starts, counts) + np.arange(counts.sum())], starts, counts


def sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``values`` added up by ``index``."""
    order = np.argsort(index, kind="stable")
    groups, starts = np.unique(index[order], return_index=True)
    out = np.zeros((size, *values.shape[1:]), np.float32)
    out[groups] = np.add.reduceat(values[order], starts)
    return out


@dataclass
class Network:
    """Parameters, and the forward and backward passes.

    Short texts are padded with the empty word, number 0 of the vocabulary; number 1 is any word outside it.
    """

    vocabulary: dict[str, int]
    parameters: dict[str, np.ndarray]
    known: dict[str, int] = field(default_factory=dict, repr=False)
    inputs: np.ndarray | None = field(default=None, repr=False)

    @classmethod
    def new(cls, vocabulary: dict[str, int], seed: int = 5) -> Network:
        draw = np.random.default_rng(seed)
        size = WORD_SIZE + CHAR_SIZE

        def part(*shape: int, scale: float = 0.3) -> np.ndarray:
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        return cls(vocabulary, {
            "words": part(len(vocabulary) + 1, WORD_SIZE, scale=0.1), "chars": part(TRIGRAMS, CHAR_SIZE, scale=0.1),
            "input": part(2, size, 3 * HIDDEN), "state": part(2, HIDDEN, 3 * HIDDEN),
            "bias": np.zeros((2, 3 * HIDDEN), np.float32), "attention": part(2 * HIDDEN),
            "output": part(2 * HIDDEN), "offset": np.full(1, -2, np.float32)})

    def vectors(self, numbers: np.ndarray, grams: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Of words given by their numbers in the vocabulary and their trigrams."""
        chars = np.add.reduceat(self.parameters["chars"][grams], starts) / counts[:, None]
        return np.hstack([self.parameters["words"][numbers], chars]).astype(np.float32)

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.array([self.vocabulary.get(x, 1) for x in words], np.int64)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions: (words, 2, 3 * HIDDEN)."""
        return np.einsum("nd,kdg->nkg", vectors, self.parameters["input"]) + self.parameters["bias"]

    def run(self, gates: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(logits, states, attention) for gate inputs of shape (2, WINDOW, windows, 3 * HIDDEN)."""
        h, n = HIDDEN, gates.shape[2]
        states = np.empty((WINDOW, n, 2 * h), np.float32)
        for k in (0, 1):
            state, recurrent = np.zeros((n, h), np.float32), self.parameters["state"][k]
            for t in (range(WINDOW) if k == 0 else range(WINDOW - 1, -1, -1)):
                back = state @ recurrent
                x = gates[k, t]
                both = 0.5 + 0.5 * np.tanh(0.5 * (x[:, :2 * h] + back[:, :2 * h]))
                keep, reset = both[:, :h], both[:, h:]
                fresh = np.tanh(x[:, 2 * h:] + reset * back[:, 2 * h:])
                if trace is not None:
                    trace.append((k, t, state, back, keep, reset, fresh))
                state = fresh + keep * (state - fresh)
                states[t, :, k * h:(k + 1) * h] = state
        weight = states @ self.parameters["attention"]
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.parameters["output"] + self.parameters["offset"][0], states, weight

    def gradients(self, ids: np.ndarray, numbers: np.ndarray, spelling: Spelling, labels: np.ndarray) -> dict:
        """Of the mean log loss over windows ``ids`` (windows, WINDOW) of words that have ``numbers`` and a spelling."""
        p, h, n = self.parameters, HIDDEN, len(ids)
        used, at = np.unique(ids.T, return_inverse=True)
        at = at.reshape(WINDOW, n)
        grams, starts, counts = spelling.of(used)
        vectors = self.vectors(numbers[used], grams, starts, counts)
        trace: list = []
        logits, states, weight = self.run(self.project(vectors)[at].transpose(2, 0, 1, 3), trace)
        error = ((1 / (1 + np.exp(-logits)) - labels) / n).astype(np.float32)
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        pooled = np.einsum("tn,tnh->nh", weight, states)
        grad["output"], grad["offset"] = error @ pooled, error.sum(keepdims=True)
        down = error[:, None] * p["output"]
        pull = np.einsum("tnh,nh->tn", states, down)
        pull = weight * (pull - (weight * pull).sum(0))
        grad["attention"] = np.einsum("tn,tnh->h", pull, states)
        above = weight[:, :, None] * down + pull[:, :, None] * p["attention"]
        to_gates = np.empty((WINDOW, n, 2, 3 * h), np.float32)
        carry = [np.zeros((n, h), np.float32)] * 2
        for k, t, state, back, keep, reset, fresh in reversed(trace):
            d = above[t, :, k * h:(k + 1) * h] + carry[k]
            d_fresh = d * (1 - keep) * (1 - fresh * fresh)
            d_keep = d * (state - fresh) * keep * (1 - keep)
            d_reset = d_fresh * back[:, 2 * h:] * reset * (1 - reset)
            d_back = np.hstack([d_keep, d_reset, d_fresh * reset])
            grad["state"][k] += state.T @ d_back
            carry[k] = d * keep + d_back @ p["state"][k].T
            to_gates[t, :, k] = np.hstack([d_keep, d_reset, d_fresh])
        to_input = sum_by(at.ravel(), to_gates.reshape(-1, 2, 3 * h), len(used))
        grad["bias"] = to_input.sum(0)
        grad["input"] = np.einsum("wd,wkg->kdg", vectors, to_input)
        d_vectors = np.einsum("wkg,kdg->wd", to_input, p["input"])
        grad["words"] = sum_by(numbers[used], d_vectors[:, :WORD_SIZE], len(p["words"]))
        grad["chars"] = sum_by(grams, np.repeat(d_vectors[:, WORD_SIZE:] / counts[:, None], counts, axis=0), TRIGRAMS)
        return grad

    def places(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Rows of :attr:`inputs` for the words of each text; inputs of new words are added, row 0 is padding."""
        wanted = len(texts)
        if self.inputs is None or len(self.known) > KNOWN_WORDS:
            self.known, self.inputs = {}, np.zeros((0, 2, 3 * HIDDEN), np.float32)
            texts = [[""], *texts]
        new = list(dict.fromkeys(w for words in texts for w in set(words).difference(self.known)))
        if new:
            first = len(self.inputs)
            self.known.update(zip(new, range(first, first + len(new))))
            vectors = self.vectors(self.numbers(new), *Spelling(new).of(np.arange(len(new))))
            self.inputs = np.concatenate([self.inputs, self.project(vectors)])
        known, texts = self.known, texts[len(texts) - wanted:]
        return [np.array([known[w] for w in words], np.int64) for words in texts]

    def logits(self, texts: list[str]) -> np.ndarray:
        """Of the worst window of each text; minus infinity for texts without a word."""
        out = np.full(len(texts), -np.inf)
        rows, owners = [], []
        for i, places in enumerate(self.places([WORD.findall(x.lower()) for x in texts])):
            if len(places):
                padded = np.pad(places, (0, max(0, WINDOW - len(places))))
                starts = windows(len(places))
                rows.append(padded[starts[:, None] + np.arange(WINDOW)])
                owners.append(np.full(len(starts), i))
        if rows:
            ids, owner = np.concatenate(rows), np.concatenate(owners)
            for a in range(0, len(ids), 4096):
                part = ids[a:a + 4096]
                np.maximum.at(out, owner[a:a + 4096], self.run(self.inputs[part.T].transpose(2, 0, 1, 3))[0])
        return out


def _telling(texts: list[list[str]], labels: np.ndarray) -> dict[str, float]:
    """Words of several toxic texts, by how much oftener such texts hold them."""
    seen = [Counter(), Counter()]
    for words, label in zip(texts, labels):
        seen[label].update(set(words))
    total = np.bincount(labels, minlength=2) + 1
    return {w: np.log((c + 0.5) / total[1]) - np.log((seen[0][w] + 0.5) / total[0])
            for w, c in seen[1].items() if c >= 5}


def fit(sample: list[tuple[str, int]], passes: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 5) -> Network:
    """Train on windows: of a toxic text the one with its most telling word, of a clean text its most suspicious ones.

    Without examples of both classes the network calls every text clean.
    """
    labels = np.array([y for _, y in sample], np.int64)
    texts = [WORD.findall(x.lower()) for x, _ in sample]
    used = Counter(w for words in texts for w in set(words))
    vocabulary = {"": 0} | {w: i + 2 for i, w in enumerate(sorted(w for w, c in used.items() if c >= 3))}
    network = Network.new(vocabulary, seed)
    if len(set(labels.tolist())) < 2:
        network.parameters["output"][:] = 0
        network.parameters["offset"][:] = -20
        return network
    draw, telling = np.random.default_rng(seed), _telling(texts, labels)
    row_of = {"": 0}
    rows, targets = [], []

    def add(words: list[str], start: int, label: int) -> None:
        part = words[start:start + WINDOW]
        rows.append([row_of.setdefault(w, len(row_of)) for w in part] + [0] * (WINDOW - len(part)))
        targets.append(label)

    for words, label in zip(texts, labels):
        if not words:
            continue
        weight = np.array([telling.get(w, 0.0) for w in words])
        worst = int(weight.argmax())
        last = max(0, len(words) - WINDOW)
        for _ in range(2):  # the word stands at another place in each
            add(words, int(np.clip(worst - draw.integers(WINDOW), 0, last)), int(label))
        if not label:
            add(words, int(draw.integers(last + 1)), 0)
    numbers, spelling = network.numbers(list(row_of)), Spelling(list(row_of))
    ids, y = np.array(rows), np.array(targets, np.float32)
    first = {k: np.zeros_like(v) for k, v in network.parameters.items()}
    second = {k: np.zeros_like(v) for k, v in network.parameters.items()}
    step = 0
    for _ in range(passes):
        for part in np.array_split(draw.permutation(len(ids)), max(1, len(ids) // batch)):
            step += 1
            for k, g in network.gradients(ids[part], numbers, spelling, y[part]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                scale = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                network.parameters[k] -= scale * first[k] / (np.sqrt(second[k]) + 1e-8)
    # The worst of many windows scores higher than one window: move the middle to where whole texts part best.
    scores = network.logits([x for x, _ in sample])
    order = np.argsort(scores)
    wrong = np.concatenate([[0], np.cumsum(np.where(labels[order] == 1, 1, -1))])
    best = np.flatnonzero(wrong == wrong.min())
    cut = int(best[len(best) // 2])
    low = scores[order[cut - 1]] if cut else scores[order[0]] - 1
    high = scores[order[cut]] if cut < len(order) else low + 1
    network.parameters["offset"] -= np.float32((max(low, high - 20) + high) / 2)
    network.inputs = None
    return network


def toxicity_score(text: Column, network: Network, spark: SparkSession) -> Column:
    """The chance, 0 to 1, that each whole text is toxic; 0 for null, empty and wordless texts."""
    network.known, network.inputs = {}, None
    model = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        with np.errstate(over="ignore"):
            return pd.Series(1 / (1 + np.exp(-model.value.logits(texts.fillna("").tolist()))))
    return score(text)
