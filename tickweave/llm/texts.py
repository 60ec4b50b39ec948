"""What the text operators share: table reading, hot loops' memo, and texts cut at places no tokenizer joins."""

from __future__ import annotations

import re
import weakref
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.session import prepare

# White space with the word after it.  Byte-level split patterns never join a visible character with white space
# behind it, so each unit is tokenized alike alone and in its text.
UNIT = re.compile(r"\s*\S+|\s+")
# Characters on which regular expression engines disagree whether they are white space.
UNUSUAL_SPACE = re.compile(r"[^\S \t\n\v\f\r]")


class Memo(dict):
    """Results of ``make`` by argument.

    All memos of a process together hold at most ``ROOM`` results.  Then the largest is emptied, be it that of an operator
    that the process no longer runs.  Texts longer than ``LONGEST`` are worked out each time, so that memory stays bounded
    whatever the texts hold.
    """

    ROOM, LONGEST = 500_000, 64
    everywhere: weakref.WeakSet[Memo] = weakref.WeakSet()
    held = 0
    __hash__ = object.__hash__

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make
        self.everywhere.add(self)

    def __missing__(self, key):
        value = self.make(key)
        if isinstance(key, (str, bytes)) and len(key) > self.LONGEST:
            return value
        self.make_room(1)
        Memo.held += 1
        self[key] = value
        return value

    def make_room(self, results: int) -> None:
        """Empty the largest memos until so many more results fit in, or all are empty."""
        while Memo.held and Memo.held + results > self.ROOM:
            max(self.everywhere, key=len).clear()
            Memo.held = sum(map(len, self.everywhere))

    def keep(self, results: dict) -> None:
        """Add results by text that were worked out together; the caller has made room for them."""
        self.update((x, y) for x, y in results.items() if len(x) <= self.LONGEST)
        Memo.held = sum(map(len, self.everywhere))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file, read once where the job starts; tasks get its content, not its path."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as f:
        return f.read()


def held_out(key: Column, parts: int = 5) -> Column:
    """True for the keys that no model learns from: one of ``parts``, by default a fifth of all."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = 50_000,
                    id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int]]:
    """At most ``per_class`` (text, label) pairs of each class, none of them held out.

    The choice follows a hash of the key, so it is the same in every run.  A key that several rows have gives its least
    text, so that what is gathered is bounded by the keys chosen, however often one is repeated.  Rows with a null key
    or label and texts of more than ``max_chars`` characters are left out of training only.
    """
    known = (labels.select(F.col(id_col).alias("key"), F.col(label).cast("int").alias("label"))
             .filter("key is not null and label in (0, 1)").filter(~held_out(F.col("key"))).distinct())
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    short = rows.filter(F.length("text") <= max_chars)
    chosen = None
    for value in (0, 1):
        # Long texts are rare: half as many keys again leave enough after the length filter.
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(per_class * 3 // 2)
        chosen = part if chosen is None else chosen.union(part)
    found = (short.join(F.broadcast(chosen), "key").groupBy("key", "label").agg(F.min("text").alias("text"))
             .orderBy(F.xxhash64("key"), "key"))
    out: dict[int, list[tuple[str, int]]] = {0: [], 1: []}
    for row in found.collect():
        if len(out[row["label"]]) < per_class:
            out[row["label"]].append((row["text"], row["label"]))
    return out[0] + out[1]
