"""Near-duplicates by SimHash: every pair of fingerprints within the radius is found, then joined into groups.

Covering hashing: with radius r each bit position gets a non-zero vector of r + 1 bits.  A table keeps the positions whose
vector has an odd product with the table's own vector.  Any r positions leave some table in which none of them is kept,
so two fingerprints that differ there only are equal in that table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.components import components
from tickweave.session import cut_lineage

SEED = 42
CELL = 1024  # fingerprints of one bucket that a task compares with as many others at once
BLOCK = 1 << 16  # hashes whose single bits are spread out in memory at once


def majority(hashes: np.ndarray) -> int:
    """The 64 bits that are set in more than half of the hashes."""
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(octets[i:i + BLOCK], axis=1, bitorder="little").sum(0, dtype=np.int64)
               for i in range(0, max(1, len(octets)), BLOCK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_text(text: str, shingle: int) -> int:
    """Of word shingles, repeats included; words are split at ASCII white space, with A-Z in lower case."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    return majority(np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64))


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of each whole text as a signed long with the same 64 bits; 0 for null and wordless texts."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        found = [fingerprint_text(x, shingle) for x in texts.fillna("")]
        return pd.Series(np.array(found, np.uint64).view(np.int64))
    return bits(text)


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks, 2 ** (radius + 1) - 1 of them, for which any ``radius`` bits lie outside at least one."""
    vectors = (1 << radius + 1) - 1
    masks = []
    for table in range(1, vectors + 1):
        kept = sum(1 << bit for bit in range(64) if (bit % vectors + 1 & table).bit_count() % 2)
        masks.append(kept - (1 << 64) if kept >> 63 else kept)
    return masks


def _first_linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the place of the first one in its group, links followed to the end."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    group = np.arange(len(values))
    while True:
        new = np.where(near, group[None, :], len(values)).min(1)
        new = np.minimum(new, new[new])
        if (new == group).all():
            return group
        group = new


def _links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within each cell; the rows of a cell follow each other, also across batches."""
    def of(rows: pd.DataFrame) -> pd.DataFrame:
        cell = rows["cell"].to_numpy()
        values = rows["fingerprint"].to_numpy(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        sizes = np.diff(np.append(starts, len(cell)))
        a, b = [], []
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= radius]
        a.append(values[pairs])
        b.append(values[pairs + 1])
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = values[start:start + size]
            group = _first_linked(own, radius)
            linked = group != np.arange(size)
            a.append(own[linked])
            b.append(own[group[linked]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        cells = batch["cell"].to_numpy()
        if held and held[-1]["cell"].iloc[-1] == cells[-1]:
            held.append(batch)
            continue
        rest = int(np.flatnonzero(cells != cells[-1])[-1]) + 1 if (cells != cells[-1]).any() else 0
        done = pd.concat([*held, batch.iloc[:rest]])
        if len(done):
            yield of(done)
        held = [batch.iloc[rest:]]
    if held:
        yield of(pd.concat(held))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, fingerprint (signed long) and component_id, the least ``id_col``
    that links of at most ``radius`` differing bits lead to, itself included.

    Null and wordless texts have fingerprint 0 and are linked like any other.  Rows with a null key get the group of
    their fingerprint, null if no row with a key is in it.  Rows that repeat a key are linked by their texts alone.

    Equal fingerprints become one before any search, so copies cost nothing more.  Different ones meet in the tables of
    :func:`covering_masks`.  A bucket of more than ``CELL`` fingerprints is cut into blocks, and each two of them are
    compared by a task of their own, which returns a link per fingerprint, not per pair.
    """
    prints = cut_lineage(docs.select(F.col(id_col).alias("key"), fingerprint(F.col(text_col), shingle)
                                     .alias("fingerprint")))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("key").alias("first")))
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                       for i, mask in enumerate(covering_masks(radius))])
    placed = (distinct.select("fingerprint", F.explode(tables).alias("at"))
              .select("fingerprint", F.xxhash64("at.table", "at.bits").alias("bucket")))
    shared = placed.groupBy("bucket").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / CELL).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = (placed.join(shared, "bucket").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     "fingerprint"))
    links = (cells.repartition("cell").sortWithinPartitions("cell")
             .mapInPandas(lambda batches: _links(batches, radius), "a long, b long"))
    linked = components(links)
    names = (linked.join(distinct, F.col("node") == F.col("fingerprint"))
             .groupBy("component").agg(F.min("first").alias("least")))
    groups = (distinct.join(linked.join(names, "component").select("node", "least"),
                            F.col("fingerprint") == F.col("node"), "left")
              .select(F.bitwise_not("fingerprint").alias("flipped"), F.coalesce("least", "first").alias("component_id")))
    # Joined by another form of the fingerprint: both sides are then shuffled for the join, and Spark can split a
    # fingerprint that very many copies share.
    return (prints.join(groups, F.bitwise_not("fingerprint") == F.col("flipped"))
            .select(F.col("key").alias(id_col), "fingerprint", "component_id"))
