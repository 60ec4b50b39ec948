"""Benchmark decontamination: passages of documents that are, nearly word for word, an item of a benchmark.

An item is compared with windows of its own number of words.  Only windows that share a shingle with some item can be
similar at all, so SimHash fingerprints are made of those alone.  A multi-index over blocks of the fingerprint finds every
item within the radius, and the exact similarity of the weighted shingles decides.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.simhash import majority
from tickweave.llm.texts import Memo

WORD = re.compile(r"\w+")
SHINGLE, SIMILARITY = 5, 0.8
# Windows as similar as that differ in some 10 of 64 bits; 23 leaves five standard deviations.
RADIUS, BLOCKS = 23, 8
ITEMS = 20_000  # items that one scan of the documents looks for; a larger benchmark takes several scans
RESULT = "array<struct<item:long,similarity:double,start:long>>"
_hashes = Memo(lambda word: xxhash.xxh3_64_intdigest(word))


def word_hashes(text: str) -> np.ndarray:
    return np.array([_hashes[x] for x in WORD.findall(text.lower())], np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` words in a row."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles, each weighted by how often it stands there."""
    keys, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[:len(a)], minlength=len(keys)), np.bincount(at[len(a):], minlength=len(keys))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class Benchmark:
    """Items with their fingerprints in a multi-index, and where each of their shingles stands."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = []  # (id, number of words, shingle size, shingles)
        self.index: dict[tuple[int, int, int], list[int]] = defaultdict(list)  # by words, block and its bits
        self.prints = []
        standing: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for key, text in items:
            words = word_hashes(text)
            size = min(SHINGLE, len(words))
            if not size:
                continue
            own = shingles(words, size)
            i = len(self.items)
            self.items.append((key, len(words), size, own))
            self.prints.append(majority(own))
            for block in range(BLOCKS):
                self.index[len(words), block, self.bits(self.prints[i], block)].append(i)
            for offset, x in enumerate(own.tolist()):
                standing[size][x].append((offset, len(words)))
        self.standing = {}
        for size, found in standing.items():
            maybe = np.zeros(1 << 20, bool)  # by the first 20 bits, to pass over most shingles at once
            maybe[np.array(list(found), np.uint64) >> np.uint64(44)] = True
            self.standing[size] = maybe, {k: sorted(set(v)) for k, v in found.items()}
        width = 64 // BLOCKS
        self.flips = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
                      for bits in combinations(range(width), n)]

    @staticmethod
    def bits(value: int, block: int) -> int:
        width = 64 // BLOCKS
        return value >> block * width & (1 << width) - 1

    def within_radius(self, value: int, n_words: int) -> set[int]:
        """Items of ``n_words`` words with at most ``RADIUS`` other bits: one of the blocks has its share of them."""
        found = {i for block in range(BLOCKS) for flip in self.flips
                 for i in self.index.get((n_words, block, self.bits(value, block) ^ flip), ())}
        return {i for i in found if (self.prints[i] ^ value).bit_count() <= RADIUS}

    def find(self, text: str, least: float) -> list[dict]:
        """The best window for each item found in a text."""
        words = word_hashes(text)
        best: dict[int, tuple[float, int]] = {}
        for size, (maybe, standing) in self.standing.items():
            own = shingles(words, size)
            near = np.flatnonzero(maybe[own >> np.uint64(44)])
            windows = {(min(max(at - offset, 0), max(len(words) - n, 0)), n)
                       for at, x in zip(near.tolist(), own[near].tolist()) for offset, n in standing.get(x, ())}
            for start, n in sorted(windows):
                part = own[start:start + n - size + 1]
                for i in self.within_radius(majority(part), n):
                    key, _, item_size, item = self.items[i]
                    score = similarity(part, item) if item_size == size else 0.0
                    if score >= least and score > best.get(key, (0.0, 0))[0]:
                        best[key] = score, start
        return [{"item": k, "similarity": s, "start": at} for k, (s, at) in sorted(best.items())]


def scans(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", least: float = SIMILARITY):
    """Functions from a text column to its :data:`RESULT`, one for each ``ITEMS`` items.

    Null ids, null texts and items without a word are left out.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    parts = math.ceil(items.count() / ITEMS)

    def scan(part: int):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        index = spark.sparkContext.broadcast(sorted((r["id"], r["text"]) for r in rows))
        made: list[Benchmark] = []

        @F.pandas_udf(RESULT)
        def find(texts: pd.Series) -> pd.Series:
            if not made:
                made.append(Benchmark(index.value))
            return texts.fillna("").map(lambda x: made[0].find(x, least))
        # Spark would repeat the scan in a filter that it derives from an explode of a deterministic function.
        return find.asNondeterministic()

    return [scan(i) for i in range(parts)]


def contaminated(text: Column, finders: list) -> Column:
    """Whether a text holds an item; false for null and empty texts."""
    return reduce(lambda a, b: a | b, [F.size(f(text)) > 0 for f in finders], F.lit(False))


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Each document and item that it holds: ``id_col``, item_id, similarity and start_word of the best window.

    Words are runs of letters, digits and underscores in lower case.  Items of fewer than five words are one shingle and
    must stand word for word.  Documents without an item, and null and empty texts, give no row; a repeated row gives its
    rows again.
    """
    out = None
    for find in scans(benchmark, least=least):
        part = docs.select(F.col(id_col), F.explode(find(F.col(text_col))).alias("found"))
        out = part if out is None else out.union(part)
    if out is None:
        out = docs.filter("false").select(F.col(id_col), F.explode(F.array().cast(RESULT)).alias("found"))
    return out.select(id_col, F.col("found.item").alias("item_id"), "found.similarity",
                      F.col("found.start").alias("start_word"))
