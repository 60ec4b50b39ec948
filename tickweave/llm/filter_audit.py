"""How text filters overlap: what each removes in every order in which they can be applied.

Two of the filters look at a document's words.  They are decided from a sparse document-term matrix, kept in shards of
compressed sparse rows whose columns are numbers from one dictionary of all words.  A shard sends each of its words once to
be numbered, however often it repeats it, so that common words are no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.session import run_folder

FILTERS = "ABCDE"  # few words, repeated words, capitals, signs of markup, copies
SHARD_BYTES = 16 << 20
BUCKETS = 4096  # parts of the dictionary that are numbered apart
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _counted(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The different words of some texts, and for each text in turn the places and numbers of those it holds."""
    words = pc.ascii_split_whitespace(texts)
    row, word = pc.list_parent_indices(words), words.flatten()
    real = pc.not_equal(word, "")  # white space at the ends of a text leaves empty words
    coded = word.filter(real).dictionary_encode()
    width = max(1, len(coded.dictionary))
    cells, counts = np.unique(row.filter(real).to_numpy().astype(np.int64) * width + coded.indices.to_numpy(),
                              return_counts=True)
    return coded.dictionary, np.bincount(cells // width, minlength=len(texts)), cells % width, counts


def _shard(number: int, rows: list[pa.Array], parts: list[tuple]) -> pa.RecordBatch:
    """One row that holds the matrix of these texts, its columns numbered by the shard's own words."""
    coded = pa.concat_arrays([x[0] for x in parts]).dictionary_encode()
    first = np.cumsum([0, *[len(x[0]) for x in parts]])
    places = coded.indices.to_numpy()[np.concatenate([x[2] + at for x, at in zip(parts, first)])]
    starts = np.concatenate([[0], np.cumsum(np.concatenate([x[1] for x in parts]))])

    def whole(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), whole(pa.concat_arrays(rows)), whole(pa.array(starts, pa.int32())),
         whole(pa.array(places, pa.int32())), whole(pa.array(np.concatenate([x[3] for x in parts]), pa.int32())),
         whole(coded.dictionary)], ["shard", "rows", "starts", "places", "counts", "words"])


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Batches are counted as they come, so that a shard's texts are never in memory together."""
    number, rows, parts, filled = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        rows.append(batch["row"])
        parts.append(_counted(batch["text"]))
        filled += batch["text"].nbytes
        if filled > size:
            yield _shard(number, rows, parts)
            number, rows, parts, filled = number + 1, [], [], 0
            pa.default_memory_pool().release_unused()
    if rows:
        yield _shard(number, rows, parts)
    pa.default_memory_pool().release_unused()


def term_matrix(docs: DataFrame, text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The document-term matrix of ``docs`` in shards: shard, ``rows`` (the other columns of each text), ``starts`` (where
    each row begins, and the end of the last), ``terms`` (numbers of its different words) and ``counts``.

    A word is a longest run without ASCII white space, and has the same number in all shards.  A null text has no words.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    ints = T.ArrayType(T.IntegerType())
    own = (T.StructType().add("shard", "long").add("rows", T.ArrayType(rows.schema["row"].dataType))
           .add("starts", ints).add("places", ints).add("counts", ints).add("words", T.ArrayType(T.StringType())))
    path = f"{run_folder(docs.sparkSession, 'term-matrix')}/shards"
    # A file for each shard: writers and readers hold many rows of a file at once, and shards are large rows.
    (rows.mapInArrow(lambda x: _shards(x, shard_bytes), own).write.option("maxRecordsPerFile", 1)
     .option("compression", "zstd").parquet(path))
    shards = docs.sparkSession.read.schema(own).parquet(path)
    words = (shards.select("shard", F.posexplode("words").alias("place", "word"))
             .withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(BUCKETS))))
    in_bucket = F.dense_rank().over(Window.partitionBy("bucket").orderBy("word")).cast("long")
    numbered = words.select("shard", "place", (in_bucket * BUCKETS + F.col("bucket")).alias("term"))

    def numbers(left: pa.Table, right: pa.Table) -> pa.Table:
        terms = np.zeros(len(right), np.int64)
        terms[right["place"].to_numpy()] = right["term"].to_numpy()
        places = left["places"].combine_chunks()
        own_terms = pa.ListArray.from_arrays(places.offsets, pa.array(terms[places.flatten().to_numpy()]))
        return left.drop_columns(["places"]).append_column("terms", own_terms)

    result = T.StructType([f for f in shards.schema if f.name not in ("places", "words")]).add("terms", T.ArrayType(T.LongType()))
    return (shards.drop("words").groupBy("shard").cogroup(numbered.groupBy("shard")).applyInArrow(numbers, result))


def word_numbers(matrix: DataFrame) -> DataFrame:
    """For each row of a :func:`term_matrix`: ``row``, n_words (the sum of the row) and n_terms (its nonzero cells)."""
    def numbers(i: Column) -> Column:
        start, end = F.get("starts", i), F.get("starts", i + 1)
        own = F.slice("counts", start + 1, end - start)
        return F.struct(F.get("rows", i).alias("row"), F.aggregate(own, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_words"),
                        (end - start).alias("n_terms"))
    return matrix.select(F.inline(F.transform(F.sequence(F.lit(0), F.size("rows") - 1), numbers)))


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
             shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``id_col``, part and ``failed``, a boolean for each of the five filters, for every row of ``docs``.

    A: under 50 words.  B: fewer than 65 different words in 100.  C: more than 5 capitals A-Z in 100 characters.  D: one of
    the signs #$%&*|.  E: a row with a smaller id has the same text; rows without an id come after all others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    described = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(text)).alias("digest"), (100 * capitals > 5 * F.length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"), text.alias("text"))
    path = f"{run_folder(docs.sparkSession, 'filter-audit')}/rows"
    word_numbers(term_matrix(described, shard_bytes=shard_bytes)).select("row.*", "n_words", "n_terms").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    # Joined by text and id together, so that many copies of one text don't meet in one task.
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id")
    first = rows.groupBy("digest").agg(F.min(place).alias("first")).select(
        F.col("digest").alias("of"), "first.id", F.lit(True).alias("is_first"))
    joined = rows.alias("r").join(first.alias("f"), (F.col("digest") == F.col("of")) & F.col("r.id").eqNullSafe(
        F.col("f.id")), "left")
    failed = {"A": F.col("n_words") < 50, "B": 100 * F.col("n_terms") < 65 * F.col("n_words"), "C": F.col("C"),
              "D": F.col("D"), "E": F.col("is_first").isNull()}
    return joined.select(F.col("r.id").alias(id_col), "part", F.struct(*[failed[x].alias(x) for x in FILTERS]).alias("failed"))


def every_order(groups: pd.DataFrame) -> pd.DataFrame:
    """What each filter does at each step of every order, from the numbers of one part's texts by what they fail."""
    def numbers(which: np.ndarray) -> np.ndarray:
        return np.bincount(groups["failed"][which], groups["texts"][which], 1 << len(FILTERS)).astype(np.int64)

    texts, good, toxic = (numbers(x) for x in (np.ones(len(groups), bool), groups["good"], groups["toxic"]))
    failed = np.arange(1 << len(FILTERS))
    bits = {x: 1 << i for i, x in enumerate(FILTERS)}
    out = []
    for order in permutations(FILTERS):
        before = 0
        for step, x in enumerate(order, 1):
            here, earlier = failed & bits[x] > 0, failed & before > 0
            gone = here & ~earlier
            before |= bits[x]
            out.append(("".join(order), step, x, texts[failed & before == 0].sum(), texts[gone].sum(),
                        texts[here & earlier].sum(), texts[bits[x]], good[gone].sum(), toxic[gone].sum()))
    found = pd.DataFrame(out, columns=["filter_order", "step", "filter", *COUNTS[:-1]])
    found["shapley"] = found.groupby("filter")["removed"].transform("sum")
    found["part"] = groups["part"].iloc[0]
    return found[["part", "filter_order", "step", *COUNTS]]


def interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 part_col: str = "source", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """For each part, order of the five filters and step: how many texts are kept, removed, and so on.

    ``redundant`` texts fail the step's filter but are gone already, ``unique_fails`` fail no other one, good_lost and
    toxic_lost are labelled among those removed here, and ``shapley`` adds up what the filter removes over all orders.
    Texts without a label, or with a null one, are neither good nor toxic; of several labels for an id any 1 counts.
    A null part is the part with an empty name.  Repeated rows count each time.  Without rows there is no part.
    """
    def marked(label: str) -> Column:
        return F.coalesce(F.bool_or(F.col(label) == 1), F.lit(False)).alias(label)

    known = labels.groupBy(F.col(id_col).alias("labelled")).agg(marked("quality"), marked("toxic"))
    code = sum((F.col("failed")[x].cast("int") * (1 << i) for i, x in enumerate(FILTERS)), F.lit(0))
    groups = (failures(docs, id_col, text_col, part_col, shard_bytes).join(known, F.col(id_col) == F.col("labelled"), "left")
              .groupBy("part", code.alias("failed"), F.coalesce("quality", F.lit(False)).alias("good"),
                       F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.count("*").alias("texts")))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{x} long" for x in COUNTS)
    return groups.groupBy("part").applyInPandas(every_order, schema)  # at most 128 rows of one part
