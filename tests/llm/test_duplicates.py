"""Line deduplication, near-duplicates and benchmark passages against plain brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tickweave.llm import decontaminate, line_dedup, simhash
from tickweave.llm.components import components

SPACE = " \t\n\v\f\r"
LONG = "This line of made-up text is long enough to count as shared"


def test_shared_lines_stay_in_the_largest_document(documents):
    rows = [(i, f"own {i}\n  {LONG.upper() if i % 2 else LONG}\t\nshort\n{LONG}") for i in range(1, 7)]
    rows += [(20 + i, f"{LONG} of four\n") for i in range(4)] + [(None, LONG), (30, None), (31, ""), (32, "\n\n"), (2, LONG)]
    got = {(r["row"]["doc_id"], r["row"]["text"]): r for r in line_dedup.dedup_lines(documents(rows)).collect()}
    assert len(got) == len(rows)

    def key(line):
        return "".join(c.lower() if c < "\x80" else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        r = got[i, text]
        assert (r["kept"], r["n_lines"], r["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept)), i
    assert line_dedup.dedup_lines(documents([])).count() == 0


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if c < "\x80" else c for c in text)
    for c in SPACE[1:]:
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_masks_cover_every_choice_of_bits():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for bits in combinations(range(64), radius):
            changed = sum(1 << b for b in bits)
            assert any(changed & mask == 0 for mask in masks)


def test_groups_equal_those_of_all_pairs(documents, monkeypatch):
    draw = random.Random(5)
    base = [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=150)) for _ in range(12)]
    rows = [(None, base[0]), (900, None), (901, " \n"), (902, "Éa b"), (902, "éa b")]
    for i in range(260):
        words = draw.choice(base).split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = draw.choice("XYZ")
        rows.append((i // 2 if i > 250 else i, " ".join(words)))
    prints = [plain_fingerprint(t or "") for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            group[root(j)] = root(i)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[root(i)] = min(key, least.get(root(i), key))
    expected = Counter((key, prints[i], least.get(root(i))) for i, (key, _) in enumerate(rows))
    for cell in (1024, 8):  # the second cuts large buckets into many blocks
        monkeypatch.setattr(simhash, "CELL", cell)
        got = simhash.near_duplicates(documents(rows)).collect()
        assert Counter((r[0], r["fingerprint"] % 2 ** 64, r["component_id"]) for r in got) == expected
    assert simhash.near_duplicates(documents([])).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark, documents):
    a, b, c, d = (" ".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=80)) for i in range(4))
    rows = [(5, a), (5, a), (None, b), (None, b), (3, c), (7, c), (7, d), (None, a)]
    docs = documents(rows)
    got = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == Counter([(5, a), (None, b), (3, c), (7, d)])
    assert corpus_pipeline.keep_one_of_each(spark, documents([]), "").count() == 0


def test_components_of_a_long_path_a_star_and_null_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, 100 + i) for i in range(40)] + [(7, None), (900, 900), (3, 2)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in [*range(100, 140), 500]}


@pytest.fixture(scope="module")
def benchmark(spark):
    draw = random.Random(8)
    texts = [" ".join(f"w{draw.randrange(400)}" for _ in range(n)) for n in (3, 5, 15, 30, 59, 59)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(70, None), (None, "a b c d e f"), (71, "..."), (2, texts[2])]
    return texts, spark.createDataFrame(rows, "item_id long, text string")


def shingle_counts(text):
    words = text.lower().split()
    n = min(5, len(words))
    return Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))


def test_every_window_similar_to_an_item_is_found(documents, benchmark):
    texts, table = benchmark
    draw = random.Random(9)

    def filler(n):
        return " ".join(f"f{draw.randrange(900)}" for _ in range(n))
    rows = [(i, f"{filler(draw.randrange(40))} {t.upper()} {filler(draw.randrange(40))}") for i, t in enumerate(texts)]
    for i in range(60):
        words = texts[3 + i % 3].split()
        for _ in range(1 + i % 2):
            words[draw.choice([0, 1, 2, -1, -2, len(words) // 2])] = "changed"
        rows.append((100 + i, f"{filler(20)} {' '.join(words)} {filler(9)}"))
    rows += [(200, filler(300)), (201, None), (202, ""), (None, texts[4]), (0, rows[0][1])]
    expected = Counter()
    for key, text in rows:
        words = (text or "").lower().split()
        for item, content in enumerate(texts):
            n, own = len(content.split()), shingle_counts(content)
            best = 0
            for at in range(max(1, len(words) - n + 1)):
                part = shingle_counts(" ".join(words[at:at + n]))
                if part and len(next(iter(part))) == min(5, n):
                    best = max(best, (part & own).total() / (part | own).total())
            if best >= 0.8:
                expected[key, item, round(best, 6)] += 1
    got = decontaminate.leaks(documents(rows), table).collect()
    assert Counter((r["doc_id"], r["item_id"], round(r["similarity"], 6)) for r in got) == expected
    assert expected.total() > len(texts)


def test_large_benchmarks_take_several_scans(spark, documents, benchmark, monkeypatch):
    texts, table = benchmark
    docs = documents([(i, t) for i, t in enumerate(texts)])
    whole = decontaminate.leaks(docs, table).collect()
    monkeypatch.setattr(decontaminate, "ITEMS", 2)
    assert sorted(decontaminate.leaks(docs, table).collect()) == sorted(whole)
    assert decontaminate.leaks(docs, table.filter("false")).count() == 0
    assert decontaminate.leaks(documents([]), table).count() == 0


def test_similarity_weighs_repeats():
    assert decontaminate.similarity(np.array([1, 1, 2], np.uint64), np.array([1, 2, 2, 3], np.uint64)) == 2 / 5
