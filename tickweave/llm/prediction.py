"""Language-model scores of texts: prediction by partial matching over bytes, and single words as a base line.

The model predicts each byte from the few bytes before it.  A byte never seen after that context costs an escape, and the
next shorter context decides, without the bytes that the longer one would have given (symbol exclusion).  Each different
byte of a context gives half of one of its occurrences to the escape.

What a byte costs depends on it and its context alone.  So the trie of contexts is a table with one row for each run of
bytes, the cost of each run is worked out once for the whole corpus, and texts look their runs up.  Texts are handled in
blocks: each block asks for every run and word that it holds once, however often it is repeated.  What a block asks for is
dealt by its hash to shares, as many as there are blocks, and travels packed: one row for a block and share, not one for
each run.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.llm.texts import held_out
from tickweave.session import run_folder

CONTEXT = 5  # bytes from which the next one is predicted, at most 7
END = b"\xff"  # ends a text, and stands for what is before it; UTF-8 never holds this byte
BLOCK_BYTES, SLICE_BYTES = 32 << 20, 1 << 20  # text that is looked up together, and that is unpacked at once
MIX = 1_000_003  # a prime: the rest of a run by it depends on all its bytes
SMOOTH = 0.1
RESULT = (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))


def _in_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Texts as words in lower case with single spaces, in packed slices, dealt to blocks in the order in which they come."""
    block, in_block, filled, kind = TaskContext.get().partitionId() << 32, 0, 0, None
    keys, held, content = [], [], []

    def packed() -> pa.RecordBatch:
        data = END.join(content)
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([keys], pa.list_(kind)), pa.array([held], pa.list_(pa.bool_())),
             pa.array([len(data)]), pa.array([pa.compress(data, "zstd", asbytes=True)], pa.binary())],
            ["block", "key", "held_out", "size", "content"])

    for batch in batches:
        kind = batch["key"].type
        for key, is_held, text in zip(*[batch[c].to_pylist() for c in ("key", "held_out", "text")]):
            keys.append(key)
            held.append(is_held)
            content.append(b" ".join((text or "").encode().lower().split()))
            filled += len(content[-1])
            if filled > min(size, SLICE_BYTES):
                yield packed()
                in_block, filled = in_block + filled, 0
                keys, held, content = [], [], []
                if in_block > size:
                    block, in_block = block + 1, 0
    if keys:
        yield packed()


def _unpacked_texts(size: int, content: bytes) -> list[bytes]:
    return pa.decompress(content, size, "zstd", asbytes=True).split(END) if size else [b""]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, the lowest byte of each first: the high ones repeat, so that they shrink when they are stored."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _joined(words: pa.Array) -> bytes:
    return b" ".join(words.to_pylist())


def _split(words: bytes) -> pa.Array:
    return pa.array(words.split(b" "), pa.large_binary())


def runs(content: list[bytes], context: int) -> np.ndarray:
    """Every byte with the ``context`` bytes before it as one number, text by text; each text ends with ``END``."""
    data = np.frombuffer(b"".join([END * context + x + END for x in content]), np.uint8)
    out = np.zeros(len(data) - context, np.int64)
    for i in range(context + 1):
        out = out << 8 | data[i:i + len(out)]
    own = np.ones(len(data), bool)
    ends = np.cumsum([context + len(x) + 1 for x in content])
    own[ends[:, None] - 1 - np.arange(context)] = False  # runs that reach into the next text
    return out[own[:len(out)]]


def word_places(content: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of the texts, the place among them of each word in turn, and where each text begins.

    Each text ends with an empty word.
    """
    words = pc.ascii_split_whitespace(pa.array([x + b" " if x else x for x in content], pa.binary()).cast("large_string"))
    coded = words.flatten().dictionary_encode()
    return coded.dictionary.cast("large_binary"), coded.indices.to_numpy(), words.offsets.to_numpy()[:-1]


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _add_up_words(words: list[pa.Array], counts: list[np.ndarray]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words, the sum of their counts, and the place among them of each word in turn."""
    coded = pa.concat_arrays([pa.array([], pa.large_binary()), *words]).dictionary_encode()
    places = coded.indices.to_numpy()
    numbers = np.concatenate([np.zeros(0, np.int64), *counts])
    return coded.dictionary, np.bincount(places, numbers, len(coded.dictionary)).astype(np.int64), places


def _learnt_uses(words: pa.Array, places: np.ndarray, starts: np.ndarray, learnt: list[bool]) -> np.ndarray:
    """How often each word stands in learnt texts, from what ``word_places`` returns."""
    of_learnt = np.repeat(learnt, np.diff(np.append(starts, len(places))))
    return np.bincount(places[of_learnt], minlength=len(words))


def _run_counts(content: list[bytes], learnt: list[bool], context: int) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of the texts and how often each stands in learnt ones."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for wanted in (True, False):
        part = [x for x, is_learnt in zip(content, learnt) if is_learnt == wanted]
        if part:
            keys, counts = np.unique(runs(part, context), return_counts=True)
            parts.append((keys, counts * wanted))
    return _add_up(*[np.concatenate(x) for x in zip(*parts)])


def _by_share(share: np.ndarray, shares: int) -> list[np.ndarray]:
    """The places of each share's elements, in order."""
    return np.split(np.argsort(share, kind="stable"), np.cumsum(np.bincount(share, minlength=shares))[:-1])


def _uses(batches: Iterator[pa.RecordBatch], context: int, shares: int) -> Iterator[pa.RecordBatch]:
    """The different runs and words of each block by their share, with their numbers in texts that the model learns from."""
    def of(block: int, found: list, words: list) -> pa.RecordBatch:
        keys, counts = _add_up(*[np.concatenate(x) for x in zip(*found)])
        names, numbers, _ = _add_up_words(*zip(*words))
        share_of_run = keys % MIX % shares
        share_of_word = np.fromiter((crc32(x) % shares for x in names.to_pylist()), np.int64, len(names))
        rows = []
        for share, (mine, named) in enumerate(zip(_by_share(share_of_run, shares), _by_share(share_of_word, shares))):
            rows.append({"share": share, "block": block, "runs": _packed(keys[mine]), "run_n": _packed(counts[mine]),
                         "words": _joined(names.take(pa.array(named))) if len(named) else None,
                         "word_n": _packed(numbers[named])})
        return pa.RecordBatch.from_pylist(rows, pa.schema(
            [("share", pa.int64()), ("block", pa.int64()), *[(c, pa.binary()) for c in ("runs", "run_n", "words", "word_n")]]))

    now, found, words = None, [], []
    for batch in batches:
        for block, held, size, content in zip(*[batch[c].to_pylist() for c in ("block", "held_out", "size", "content")]):
            if block != now and now is not None:
                yield of(now, found, words)
                found, words = [], []
            now, texts, learnt = block, _unpacked_texts(size, content), [not x for x in held]
            found.append(_run_counts(texts, learnt, context))
            names, places, starts = word_places(texts)
            words.append((names, _learnt_uses(names, places, starts, learnt)))
            if len(found) == 8:
                found = [_add_up(*[np.concatenate(x) for x in zip(*found)])]
    if now is not None:
        yield of(now, found, words)


COUNTED = pa.schema([("run", pa.int64()), ("n", pa.int64()), ("block", pa.int64()), ("words", pa.binary()),
                     ("totals", pa.binary()), ("kinds", pa.int64()), ("tokens", pa.int64())])


def _count(uses: pa.Table) -> pa.Table:
    """Adds up one share over all blocks: a row for each run, one for all words, and one for each block.

    A block that holds all learnt uses of a word knows their number itself, so only that of other words is sent back.
    """
    def of(rows: list[dict]) -> pa.Table:
        return pa.Table.from_pylist(rows, COUNTED)

    keys, counts = _add_up(*[np.concatenate([_unpacked(x, np.int64) for x in uses[c].to_pylist()]) for c in ("runs", "run_n")])
    out = [pa.table({"run": keys, "n": counts})]
    asked = uses.filter(uses["words"].is_valid())
    words = [_split(x) for x in asked["words"].to_pylist()]
    own = [_unpacked(x, np.int64) for x in asked["word_n"].to_pylist()]
    _, totals, places = _add_up_words(words, own)
    out.append(of([{"kinds": np.count_nonzero(totals), "tokens": totals.sum()}]))
    for block, names, n, place in zip(asked["block"].to_pylist(), words, own,
                                      np.split(places, np.cumsum([len(x) for x in own])[:-1]) if own else []):
        elsewhere = np.flatnonzero(totals[place] != n)
        if len(elsewhere):
            out.append(of([{"block": block, "words": _joined(names.take(pa.array(elsewhere))),
                            "totals": _packed(totals[place[elsewhere]])}]))
    return pa.concat_tables(out, promote_options="default").select(COUNTED.names)


def _answer(uses: pa.Table, costs: pa.Table) -> pa.Table:
    """The costs of the runs that each block asks for, from those of one share."""
    order = np.argsort(costs["run"].to_numpy())
    keys, values = costs["run"].to_numpy()[order], costs["cost"].to_numpy()[order]
    found = [_packed(values[np.searchsorted(keys, _unpacked(x, np.int64))]) for x in uses["runs"].to_pylist()]
    return pa.table({"block": uses["block"], "runs": uses["runs"], "costs": pa.array(found, pa.binary())})


def run_costs(counts: DataFrame, context: int) -> DataFrame:
    """The log10 probability of the last byte of each ``run`` after the ones before it; ``n`` says how often it was learnt.

    Works from the shortest context to the longest.  ``escaped`` is the log10 probability of a byte once its context has
    been given up: that in the next shorter context, among the bytes that the longer one has not seen.
    """
    shorter = None
    for length in range(1, context + 2):
        mask = (1 << 8 * length) - 1
        level = counts if length > context else (
            counts.groupBy(F.col("run").bitwiseAND(F.lit(mask)).alias("run")).agg(F.sum("n").alias("n")))
        around = Window.partitionBy(F.shiftright("run", 8))  # at most 256 rows, one for each byte
        seen = F.col("n") > 0
        totals = {"total": F.sum("n").over(around), "kinds": F.count_if(seen).over(around)}
        if shorter is None:
            level = level.withColumns(totals).withColumn("escaped", -F.log10(F.lit(256) - F.col("kinds")))
        else:
            rest, new = F.col("less_total") - F.col("known"), F.col("less_kinds") - F.col("kinds")
            escaped = (F.when(F.col("less_n") > 0, F.log10((F.col("less_n") - 0.5) / rest))
                       .when(new > 0, F.log10(new / 2 / rest) + F.col("less_escaped")).otherwise(F.col("less_escaped")))
            level = (level.withColumn("less_run", F.col("run").bitwiseAND(F.lit(mask >> 8)))
                     .join(shorter.select(*[F.col(c).alias(f"less_{c}") for c in shorter.columns]), "less_run")
                     .withColumns(totals | {"known": F.sum(F.when(seen, F.col("less_n")).otherwise(0)).over(around)})
                     .select("run", "n", "total", "kinds", F.when(~seen, escaped).alias("escaped")))
        shorter = level
    return shorter.select("run", F.when(F.col("n") > 0, F.log10((F.col("n") - 0.5) / F.col("total")))
                          .when(F.col("total") > 0, F.log10(F.col("kinds") / 2 / F.col("total")) + F.col("escaped"))
                          .otherwise(F.col("escaped")).alias("cost"))


def _score(texts: pa.Table, found: pa.Table, context: int, size: float) -> pa.Table:
    """Scores of the texts of one block from the costs of its runs and the numbers of words that other blocks hold too."""
    def numbers(column: str, kind: type) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *[_unpacked(x.as_py(), kind) for x in found[column].drop_null()]])

    run_keys, run_cost = pa.array(numbers("runs", np.int64)), numbers("costs", np.float32)
    slices = list(zip(*[texts[c].to_pylist() for c in ("size", "content", "held_out")]))
    own = []
    for length, content, held in slices:
        words, places, starts = word_places(_unpacked_texts(length, content))
        own.append((words, _learnt_uses(words, places, starts, [not x for x in held]), places, starts))
    words, word_n, ids = _add_up_words([x[0] for x in own], [x[1] for x in own])
    asked = pa.concat_arrays([pa.array([], pa.large_binary()), *[_split(x.as_py()) for x in found["words"].drop_null()]])
    elsewhere = pc.index_in(words, asked)
    word_n[elsewhere.is_valid().to_numpy(zero_copy_only=False)] = numbers("totals", np.int64)[elsewhere.drop_null().to_numpy()]
    word_cost = np.log10((word_n + SMOOTH) / size)
    out, done_words = [], 0
    for (length, content, _), (names, _, places, starts) in zip(slices, own):
        part = _unpacked_texts(length, content)
        each = run_cost[pc.index_in(pa.array(runs(part, context)), run_keys).to_numpy()].astype(np.float64)
        place = ids[done_words:done_words + len(names)][places]
        done_words += len(names)
        out.append({"n_tokens": np.diff(np.append(starts, len(place))),
                    "n_known": np.add.reduceat((word_n[place] > 0).astype(np.int64), starts),
                    "base_score": np.add.reduceat(word_cost[place], starts),
                    "score": np.add.reduceat(each, np.cumsum([0, *[len(x) + 1 for x in part[:-1]]]))})
    done = {name: pa.array(np.concatenate([x[name] for x in out]) if out else [], pa.int64() if kind == "long" else pa.float64())
            for name, kind in RESULT}
    pa.default_memory_pool().release_unused()
    return pa.table({"key": pc.list_flatten(texts["key"]), "held_out": pc.list_flatten(texts["held_out"]), **done})


def text_scores(docs: DataFrame, held: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                context: int = CONTEXT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the log10 probability that the model gives to the text with A-Z in lower case and single spaces between
    its words.  ``base_score`` is that of its words alone, each by its share of all learnt words; ``n_known`` of its
    ``n_tokens`` words were learnt.  The end of a text counts as a word in all of these.

    The model learns from every text whose row does not make ``held`` true (by default a tenth of all ids does).  A null
    text counts as empty, which is its end alone.  Rows with a null id are learnt from; repeated rows count each time.
    Without a text to learn from every byte is equally likely.
    """
    held = held_out(F.col(id_col), 10) if held is None else held
    rows = docs.select(F.col(id_col).alias("key"), F.coalesce(held, F.lit(False)).alias("held_out"),
                       F.col(text_col).alias("text"))
    spark, target = docs.sparkSession, run_folder(docs.sparkSession, "text-scores")
    schema = T.StructType([T.StructField("block", T.LongType()),
                           *[T.StructField(x.name, T.ArrayType(x.dataType)) for x in rows.drop("text").schema],
                           T.StructField("size", T.LongType()), T.StructField("content", T.BinaryType())])
    rows.mapInArrow(lambda x: _in_blocks(x, block_bytes), schema).write.parquet(f"{target}/texts")
    texts = spark.read.schema(schema).parquet(f"{target}/texts")
    shares = max(1, texts.select("block").distinct().count())
    (texts.select("block", "held_out", "size", "content").mapInArrow(
        lambda x: _uses(x, context, shares),
        "share long, block long, runs binary, run_n binary, words binary, word_n binary").write.parquet(f"{target}/uses"))
    uses = spark.read.parquet(f"{target}/uses")
    (uses.groupBy("share").applyInArrow(
        _count, "run long, n long, block long, words binary, totals binary, kinds long, tokens long")
     .write.parquet(f"{target}/counts"))
    counts = spark.read.parquet(f"{target}/counts")
    kinds, total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("kinds", "tokens")]).first()
    size = total + SMOOTH * (kinds + 1)
    costs = run_costs(counts.filter("run is not null").select("run", "n"), context).select(
        (F.pmod("run", F.lit(MIX)) % shares).alias("share"), "run", F.col("cost").cast("float").alias("cost"))
    found = (uses.select("share", "block", "runs").groupBy("share").cogroup(costs.groupBy("share"))
             .applyInArrow(_answer, "block long, runs binary, costs binary")
             .unionByName(counts.filter("words is not null").select("block", "words", "totals"), allowMissingColumns=True))
    result = rows.drop("text").schema
    for name, kind in RESULT:
        result = result.add(name, kind)
    scored = (texts.groupBy("block").cogroup(found.groupBy("block"))
              .applyInArrow(lambda left, right: _score(left, right, context, size), result))
    return scored.select(F.col("key").alias(id_col), "held_out", "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
