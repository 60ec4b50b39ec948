"""Exact token counts, also of texts too long to encode at once.

A text longer than a chunk is encoded in overlapping chunks with offsets.  Two neighbours are joined at a place where
both begin a token and where the split pattern always cuts, whatever stands around it; if the overlap holds no such
place it is widened, in the end to all that is left.
"""

from __future__ import annotations

import functools
import os
import unicodedata

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.texts import UNIT, UNUSUAL_SPACE, read_bytes

CHUNK, OVERLAP = 65_536, 256
MEMO_UNITS, MEMO_CHARS = 300_000, 64  # pieces of text whose counts are remembered, and the longest of them


def always_cut(text: str, at: int) -> bool:
    """Whether every byte-level split begins a piece at ``at``: white space after a visible character, or a change
    between letters and digits."""
    before, after = text[at - 1], text[at]
    if after in " \t\n\v\f\r":
        return not before.isspace()
    kinds = {unicodedata.category(before)[0], unicodedata.category(after)[0]}
    return kinds == {"L", "N"}


class TokenCounter:
    """Counts tokens as the tokenizer of a JSON definition gives them, without special tokens around the text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where each token of a chunk begins, as positions in the text."""
        offsets = self.tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        return np.array([x[0] for x in offsets], np.int64) + begin

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        if len(text) > chunk:
            return self.count_long(text, chunk, overlap)
        if UNUSUAL_SPACE.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        units, known = UNIT.findall(text), self.known
        new = list({x for x in units if x not in known})
        if new:
            if len(known) > MEMO_UNITS:
                known.clear()
                new = list(set(units))
            found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            known.update(zip(new, map(len, found)))
        total = sum([known[x] for x in units])
        for unit in new:
            if len(unit) > MEMO_CHARS:
                del known[unit]
        return total

    def count_long(self, text: str, chunk: int, overlap: int) -> int:
        total, cut, end = 0, 0, min(chunk, len(text))
        starts = self.starts(text, 0, end)
        while end < len(text):
            width, joint = overlap, None
            while joint is None:
                # The next chunk starts before the end of this one; past the last joint it can only grow forwards.
                begin = max(cut, end - width)
                if begin == cut:
                    end = min(len(text), end + width)
                    starts = self.starts(text, cut, end)
                    if end == len(text):
                        return total + len(starts)
                    width = overlap
                    chunk = max(chunk, end - cut)
                    continue
                ahead = self.starts(text, begin, min(len(text), begin + chunk))
                common = np.intersect1d(starts, ahead)
                joint = next((int(x) for x in common[::-1] if begin < x < end and always_cut(text, int(x))), None)
                width *= 4
            total += int(np.count_nonzero((starts >= cut) & (starts < joint)))
            starts, cut, end = ahead[ahead >= joint], joint, min(len(text), begin + chunk)
        return total + int(np.count_nonzero(starts >= cut))


@functools.lru_cache(maxsize=1)
def load(content: bytes) -> TokenCounter:
    return TokenCounter(content.decode())


def definition_file(spark: SparkSession, path: str) -> Broadcast:
    """The content of a tokenizer's JSON file (a vocabulary of fixed size) for all tasks."""
    return spark.sparkContext.broadcast(read_bytes(spark, path))


def token_count(text: Column, definition: Broadcast, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """The number of tokens of each whole text; 0 for null and empty texts."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = load(definition.value)
        return texts.fillna("").map(lambda x: counter.count(x, chunk, overlap)).astype("int64")
    return count(text)
