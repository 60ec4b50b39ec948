"""Quality classifier: logistic regression on hashed word n-grams, learnt online with follow-the-regularised-leader."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.texts import Memo

WORD = re.compile(r"\w+|[^\w\s]+")
BITS = 20
REPEATED = zlib.crc32(b"\0repeated")  # stands for a word that follows itself
_hashes = Memo(lambda word: zlib.crc32(word.encode()))


def features(text: str) -> np.ndarray:
    """Hashed single words and pairs, in text order, repeats included.  Runs of signs count as words."""
    words = np.array([_hashes[x] for x in WORD.findall(text.lower())], np.uint64)
    if not len(words):
        return np.zeros(0, np.int64)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    words[again] = REPEATED
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    singles = words * np.uint64(0xD6E8FEB86659FD93)
    return (np.concatenate([singles, pairs]) >> np.uint64(64 - BITS)).astype(np.int64)


def fit(sample: list[tuple[str, int]], passes: int = 4, rate: float = 2.0, smooth: float = 1.0, l1: float = 0.002,
        l2: float = 0.01, seed: int = 7) -> np.ndarray:
    """Weights by feature, the intercept last.  A feature's value is its share of the text's n-grams times ten.

    Without examples of both classes every text gets the share of ones in the sample, or 1 if it is empty.
    """
    n_features = 1 << BITS
    ones = sum(y for _, y in sample)
    if ones in (0, len(sample)):
        weights = np.zeros(n_features + 1, np.float32)
        weights[-1] = 20 if ones == len(sample) else -20
        return weights
    rows = []
    for text, label in sample:
        ids, counts = np.unique(features(text), return_counts=True)
        rows.append((np.append(ids, n_features), np.append(10 * counts / max(1, counts.sum()), 1.0), label))
    z, n = np.zeros(n_features + 1), np.zeros(n_features + 1)

    def weights(ids: np.ndarray | slice) -> np.ndarray:
        part = z[ids]
        return np.where(np.abs(part) <= l1, 0, (np.sign(part) * l1 - part) / ((smooth + np.sqrt(n[ids])) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            ids, values, label = rows[i]
            w = weights(ids)
            slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            z[ids] += slope - (np.sqrt(n[ids] + slope * slope) - np.sqrt(n[ids])) / rate * w
            n[ids] += slope * slope
    return weights(slice(None)).astype(np.float32)


def score_text(text: str, weights: np.ndarray) -> float:
    ids = features(text)
    total = float(weights[-1]) + (10 * float(weights[ids].mean(dtype=np.float64)) if len(ids) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def quality_score(text: Column, weights: np.ndarray, spark: SparkSession) -> Column:
    """The chance, 0 to 1, that each whole text is good.  Null and empty texts get that of the intercept alone."""
    model = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = model.value
        return texts.fillna("").map(lambda x: score_text(x, w)).astype("float64")
    return score(text)
