"""Which documents the pipeline's filtering stages keep; texts, labels and benchmark items are made up."""

import random

import corpus_pipeline

WORDS = "river stone garden winter letter morning village music bridge harbour lantern orchard".split()


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(90)) for _ in range(n))


def test_documents_with_a_benchmark_item_go(spark, documents, tmp_path):
    item = prose(1, 40)
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = documents([(1, None), (2, ""), (3, prose(2, 300)), (4, f"{prose(3, 100)} {item} {prose(4, 100)}"), (5, item),
                      (6, prose(5, 20)), (6, prose(5, 20)), (None, prose(6, 50))])
    kept = corpus_pipeline.drop_benchmark(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 3, 6, 6]
    assert corpus_pipeline.drop_benchmark(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_poor_documents_go(spark, documents, tmp_path):
    texts = {i: prose(i, 60) if i % 2 else "click buy now !!! $$$ " * (3 + i % 7) for i in range(1, 401)}
    rows = documents(list(texts.items()))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2, 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
    assert kept.columns == rows.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in texts if i % 2}
    # A missing text is judged like an empty one.
    odd = [r["doc_id"] for r in corpus_pipeline.keep_good(spark, documents([(1, None), (2, "")]).unionByName(rows), str(tmp_path))
           .filter("text is null or text = ''").collect()]
    assert len(odd) in (0, 2)
