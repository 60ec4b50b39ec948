"""Held-out accuracy of the classifiers, and the network's gradient by finite differences."""

import random

import numpy as np
from pyspark.sql import functions as F

from tickweave.llm import quality, toxicity
from tickweave.llm.texts import held_out, labelled_sample

WORDS = ["lorem", "ipsum", "dolor", "sit", "amet", "elit", "sed", "do", "magna", "aliqua", "ut", "enim", "minim", "quis"]


def made_up(n, toxic_share=0.3, seed=1):
    """Texts of filler words; toxic ones hold a made-up insult, some with an ending that is never learnt."""
    draw = random.Random(seed)
    out = []
    for _ in range(n):
        words = draw.choices(WORDS, k=draw.randrange(5, 120))
        label = int(draw.random() < toxic_share)
        if label:
            words[draw.randrange(len(words))] = draw.choice(["grobnik", "Zwarpel", "grobnik" + draw.choice("abcdefg")])
        out.append((" ".join(words), label))
    return out


def test_gradients_match_finite_differences():
    words = ["", *WORDS, "new"]
    net = toxicity.Network.new({"": 0} | {w: i + 2 for i, w in enumerate(WORDS)})
    net.parameters = {k: v.astype(np.float64) for k, v in net.parameters.items()}
    draw = np.random.default_rng(0)
    ids, labels = draw.integers(0, len(words), (5, toxicity.WINDOW)), np.array([0, 1, 0, 1, 1.0])
    numbers, spelling = net.numbers(words), toxicity.Spelling(words)
    found = net.gradients(ids, numbers, spelling, labels)

    def loss():
        inputs = net.project(net.vectors(numbers, *spelling.of(np.arange(len(words)))))
        logits = net.run(inputs[ids.T].transpose(2, 0, 1, 3))[0].astype(np.float64)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, values in net.parameters.items():
        place = tuple(np.unravel_index(np.abs(found[name]).argmax(), values.shape))
        before = values[place]
        values[place] = before + 0.02
        up = loss()
        values[place] = before - 0.02
        down = loss()
        values[place] = before
        assert np.isclose((up - down) / 0.04, found[name][place], rtol=0.03, atol=2e-4), name


def test_toxic_texts_are_found_wherever_the_word_stands():
    net = toxicity.fit(made_up(600))
    unseen = made_up(400, seed=2)
    right = (net.logits([x for x, _ in unseen]) > 0) == np.array([y == 1 for _, y in unseen])
    assert right.mean() > 0.97
    long = " ".join(WORDS * 500)
    assert net.logits([long])[0] < 0 < net.logits([long + " grobnik " + long])[0]


def test_toxicity_of_odd_rows(spark, documents):
    docs = documents([(1, None), (1, ""), (None, "!!! ..."), (2, "lorem ipsum")])
    for sample in ([], [("lorem", 0)], made_up(80)):
        net = toxicity.fit(sample, passes=1)
        scores = [r[0] for r in docs.select(toxicity.toxicity_score(F.col("text"), net, spark)).collect()]
        assert scores[:3] == [0, 0, 0] and 0 <= scores[3] <= 1
    assert documents([]).select(toxicity.toxicity_score(F.col("text"), net, spark)).count() == 0


def test_quality_tells_junk_from_prose():
    draw = random.Random(4)

    def text(good):
        words = draw.choices(WORDS, k=draw.randrange(10, 80))
        return " ".join(words) if good else " ".join(f"{w} |" for w in words) if draw.random() < 0.5 else \
            " ".join(w for w in words[:6] for _ in range(9))

    rows = [(text(i % 4 > 0), int(i % 4 > 0)) for i in range(800)]
    weights = quality.fit(rows[:500])
    assert np.mean([(quality.score_text(t, weights) >= 0.5) == y for t, y in rows[500:]]) > 0.97


def test_quality_of_odd_rows(spark, documents):
    docs = documents([(1, None), (1, ""), (None, "!!! ...")])
    for sample, expected in (([], 1), ([("lorem", 1)], 1), ([("lorem", 0)], 0)):
        scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), quality.fit(sample), spark)).collect()]
        assert np.allclose(scores, expected, atol=1e-6)


def test_sample_is_bounded_and_leaves_out_held_out_rows(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(200)] + [(None, "x"), (7, "text 7")])
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(250)] + [(None, 1, 1), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    sample = labelled_sample(docs, labels, "quality", 30)
    assert sorted(y for _, y in sample) == [0] * 30 + [1] * 30
    unseen = {r["text"] for r in docs.filter(held_out(F.col("doc_id"))).collect()}
    assert len(unseen) > 20 and not unseen & {t for t, _ in sample}
    assert labelled_sample(docs, labels, "toxic", 30) == [("text 3", 0)]


def test_sample_takes_one_text_of_a_repeated_key(spark, documents):
    docs = documents([(3, f"text {i}") for i in range(50, 10, -1)] + [(3, None), (4, "other")])
    labels = spark.createDataFrame([(3, 0), (4, 1)], "doc_id long, quality int")
    assert labelled_sample(docs, labels, "quality", 30) == [("text 11", 0), ("other", 1)]
