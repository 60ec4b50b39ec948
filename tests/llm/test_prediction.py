"""Text scores against a plain reading of the model's rules."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickweave.llm import prediction


def plain_scores(rows, context, held):
    """Counts every context of every learnt text, then walks through each text byte by byte."""
    def content(text):
        return b" ".join((text or "").encode().lower().split())

    after, words = defaultdict(Counter), Counter()
    for key, text in rows:
        if not held(key):
            data = b"\xff" * context + content(text) + b"\xff"
            words.update([*content(text).split(), None])
            for i in range(context, len(data)):
                for n in range(context + 1):
                    after[data[i - n:i]][data[i]] += 1

    def cost(before, byte):
        excluded, total = set(), 0.0
        for n in range(context, -1, -1):
            seen = {b: c for b, c in after[before[len(before) - n:]].items() if b not in excluded}
            if not seen:
                continue
            whole = sum(seen.values())
            if byte in seen:
                return total + math.log10((seen[byte] - 0.5) / whole)
            total += math.log10(0.5 * len(seen) / whole)
            excluded |= set(seen)
        return total - math.log10(256 - len(excluded))

    out = []
    for key, text in rows:
        data, own = b"\xff" * context + content(text) + b"\xff", [*content(text).split(), None]
        size = words.total() + 0.1 * (len(words) + 1)
        out.append((key, held(key), len(own), sum(w in words for w in own), words.total(),
                    sum(math.log10((words[w] + 0.1) / size) for w in own),
                    sum(cost(data[i - context:i], data[i]) for i in range(context, len(data)))))
    return out


def assert_equal(df, expected):
    """Costs are passed on in single precision."""
    found, expected = (sorted(x, key=str) for x in ([tuple(r) for r in df.collect()], expected))
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert [r[5:] for r in found] == [pytest.approx(r[5:], rel=1e-6) for r in expected]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["the", "The", "cat", "sat", "naïve", "zebra", "\t", "\n\n", "a", "12", "東京", "café"]
    out = [(i, " ".join(draw.choices(words, k=draw.randrange(40)))) for i in range(80)]
    return out + [(80, None), (81, ""), (None, "the cat"), (82, " \x0b "), (3, out[3][1]), (83, "qqqq" * 300),
                  (84, "\x00 \x7f"), (30, "unseen ÿ words only here")]


@pytest.mark.parametrize("context, block", [(4, 1 << 20), (4, 200), (1, 50), (6, 1000)])
def test_scores_follow_the_rules_whatever_the_blocks(documents, rows, context, block, monkeypatch):
    monkeypatch.setattr(prediction, "SLICE_BYTES", 300)
    found = prediction.text_scores(documents(rows), context=context, block_bytes=block)
    assert found.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def held(key):
        return key is not None and zlib.crc32(str(key).encode()) % 10 == 0
    assert any(held(k) for k, _ in rows)
    assert_equal(found, plain_scores(rows, context, held))


def test_nothing_to_learn_from(documents):
    assert prediction.text_scores(documents([])).count() == 0
    found = prediction.text_scores(documents([(1, "ab"), (2, None)]), held=F.lit(True))
    assert_equal(found, plain_scores([(1, "ab"), (2, None)], 4, lambda key: True))


def test_learnt_language_is_likelier_than_shuffled_letters(documents):
    draw = random.Random(6)
    words = ["river", "stone", "garden", "window", "quietly", "under", "the", "old", "bridge", "walks"]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(60)]
    mixed = ["".join(draw.sample(x, len(x))) for x in texts[:10]]
    found = prediction.text_scores(documents(list(enumerate(texts + mixed))), held=F.col("doc_id") >= 50).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert min(score[i] for i in range(50, 60)) > 0.5 * max(score[i] for i in range(60, 70))


def test_blocks_ask_in_one_row_for_each_share():
    content = [b"the cat sat", b"the dog", b""]
    data = prediction.END.join(content)
    batch = pa.RecordBatch.from_pylist([{"block": 7, "held_out": [False, True, False], "size": len(data),
                                         "content": pa.compress(data, "zstd", asbytes=True)}])
    rows = pa.Table.from_batches(prediction._uses(iter([batch]), 2, 3)).to_pylist()
    assert [(r["block"], r["share"]) for r in rows] == [(7, 0), (7, 1), (7, 2)]
    asked = Counter()
    for r in rows:
        words = r["words"].split(b" ") if r["words"] is not None else []
        asked.update(dict(zip(words, prediction._unpacked(r["word_n"], "int64").tolist(), strict=True)))
    assert asked == {b"the": 1, b"cat": 1, b"sat": 1, b"dog": 0, b"": 2}
    found = [x for r in rows for x in prediction._unpacked(r["runs"], "int64").tolist()]
    assert sorted(found) == sorted(set(prediction.runs(content, 2).tolist()))
