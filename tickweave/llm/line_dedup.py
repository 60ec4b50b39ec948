"""Line deduplication: lines that many documents share stay in one of them only."""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
KEYS = "array<binary>"


def line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """For each line the 128-bit hash of the line without outer white space and with A-Z in lower case; None for lines
    shorter than ``min_chars`` code points."""
    lines = [x.strip(SPACE) for x in text.split("\n")]
    # bytes.lower() changes A-Z alone.
    return [xxhash.xxh3_128_digest(x.encode().lower()) if len(x) >= min_chars else None for x in lines]


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Drop shared lines: ``row`` (all columns of ``docs``), kept (the text that is left), n_lines and n_dropped.

    A line of at least ``min_chars`` code points found in at least ``min_docs`` documents is dropped, with its repeats,
    from all but the largest ``id_col`` that holds it.  Kept lines stay in their order, joined by a line feed.  A null
    text counts as empty, which is one empty line.  Rows with a null key count for no line and keep all of theirs; rows
    that repeat a key are one document.

    Lines are shuffled as hashes; counting them combines within tasks first, and the join that finds the documents to
    change is an ordinary one whose frequent keys Spark splits.  A text moves once, to its list of dropped hashes.
    """
    @F.pandas_udf(KEYS)
    def distinct_keys(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda x: list({k for k in line_keys(x, min_chars) if k}))

    # Spark would repeat this in a filter that it derives from an explode of a deterministic function.
    distinct_keys = distinct_keys.asNondeterministic()

    @F.pandas_udf("kept string, n_lines long, n_dropped long")
    def reassemble(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts.fillna(""), dropped):
            lines = text.split("\n")
            kept = lines
            if gone is not None and len(gone):
                gone = {bytes(x) for x in gone}
                kept = [x for x, key in zip(lines, line_keys(text, min_chars)) if key not in gone]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["kept", "n_lines", "n_dropped"])

    held = (docs.filter(F.col(id_col).isNotNull() & (F.length(text_col) >= min_chars))
            .select(F.col(id_col).alias("holder"), F.explode(distinct_keys(F.col(text_col))).alias("key")))
    shared = (held.groupBy("key", "holder").agg(F.lit(1).alias("one"))
              .groupBy("key").agg(F.count("one").alias("holders"), F.max("holder").alias("keeper"))
              .filter(F.col("holders") >= min_docs).select(F.base64("key").alias("shared_key"), "keeper"))
    # Joined by another form of the key: both sides are then shuffled for the join, and Spark can split frequent keys.
    dropped = (held.join(shared, F.base64("key") == F.col("shared_key")).filter(F.col("holder") < F.col("keeper"))
               .groupBy("holder").agg(F.collect_set("key").alias("dropped")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("holder"))
    return (rows.join(dropped, "holder", "left")
            .select("row", reassemble(F.col("row").getField(text_col), "dropped").alias("lines"))
            .select("row", "lines.kept", "lines.n_lines", "lines.n_dropped"))
