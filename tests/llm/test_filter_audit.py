"""Filter interactions against applying the filters one after another."""

import random
import re
from itertools import permutations

import pytest

from tickweave.llm import filter_audit
from tickweave.session import prepare

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failing(key, text, rows):
    text = text or ""
    words = WORD.findall(text)
    same = [k for k, t in rows if (t or "") == text and k is not None and (key is None or k < key)]
    checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": bool(same)}
    return {x for x, bad in checks.items() if bad}


def plain_audit(rows, labels, part):
    failed = [(k, failing(k, t, rows)) for k, t in rows]
    out, removed = {}, dict.fromkeys("ABCDE", 0)
    for order in map("".join, permutations("ABCDE")):
        left = failed
        for step, x in enumerate(order, 1):
            gone = [r for r in left if x in r[1]]
            left = [r for r in left if x not in r[1]]
            all_failing = [r for r in failed if x in r[1]]
            removed[x] += len(gone)
            out[order, step] = [len(left), len(gone), len(all_failing) - len(gone), sum(r[1] == {x} for r in failed),
                                *[sum(labels.get(k, (0, 0))[i] == 1 for k, _ in gone) for i in (0, 1)]]
    return {(part, *k, *v, removed[k[0][k[1] - 1]]) for k, v in out.items()}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(90)] + ["#tag", "UPPER", "\t", " \n", "é", "Ω|"]
    out = [(i, " ".join(draw.choices(words[:draw.choice([20, 90, 96])], k=draw.choice([3, 49, 50, 51, 120])))) for i in range(120)]
    copies = [(200 + i, out[i % 7][1]) for i in range(30)]
    return out + copies + [(300, None), (301, ""), (None, out[0][1]), (None, "only here"), (5, out[5][1]), (302, " \x0b ")]


@pytest.mark.parametrize("size", [1, 5000, 1 << 24])
def test_audit_equals_applying_the_filters_in_turn(spark, documents, rows, size):
    marks = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 250, 2)]
    labels = {k: (int(a), int(b)) for k, a, b in marks}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (900, None, 1)],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(documents(rows), table, shard_bytes=size).collect()
    assert len(found) == 600
    assert {tuple(r) for r in found} == plain_audit(rows, labels, "s")


def test_words_have_one_number_in_all_shards(documents):
    docs = documents([(1, "b a b"), (2, None), (3, " a\tc "), (4, "c B")]).select("doc_id", "text").repartition(3)
    cells = {}
    for shard in filter_audit.term_matrix(docs, shard_bytes=1).collect():
        for i, row in enumerate(shard["rows"]):
            own = slice(shard["starts"][i], shard["starts"][i + 1])
            cells[row["doc_id"]] = dict(zip(shard["terms"][own], shard["counts"][own]))
    a, = cells[1].keys() & cells[3].keys()
    c, = cells[3].keys() & cells[4].keys()
    assert cells[1].pop(a) == 1 and list(cells[1].values()) == [2] and not cells[2]
    assert len({a, c, *cells[1], *cells[4]}) == 4


def test_shards_of_one_task_are_stored_apart(spark, documents):
    prepare(spark)
    docs = documents([(i, f"some words {i}") for i in range(600)]).select("doc_id", "text").repartition(1)
    matrix = filter_audit.term_matrix(docs, shard_bytes=1)
    assert len(matrix.inputFiles()) == matrix.count() > 1


def test_parts_are_counted_apart_and_empty_tables_have_none(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(documents([]), labels).count() == 0
    docs = spark.createDataFrame([(1, "x", None), (2, "x", "a"), (3, "y", "")], "doc_id long, text string, source string")
    found = filter_audit.interactions(docs, labels).filter("filter_order = 'EABCD'").collect()
    kept = {(r["part"], r["step"]): r["kept"] for r in found}
    assert kept == {("", 1): 2, ("a", 1): 0} | {(p, s): 0 for p in ("", "a") for s in range(2, 6)}
