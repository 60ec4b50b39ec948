"""Streams that follow pages and messages give the batch result for any split into micro-batches."""

import os

from pyspark.sql import functions as F

from compare import same
from tickweave.operators import features
from tickweave.plans import analytics, messages, pages
from tickweave.sources import tables
from tickweave.streaming import documents, prices


def dealt(spark, table, path, files):
    """Rows out of order over several files."""
    table.repartition(files, F.xxhash64(*table.columns)).write.parquet(path)
    return path


def test_price_table_is_the_newest_quote_for_any_batches(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    feeds = tables.feeds(spark, base)
    # A made-up page of a quote feed without a quote.
    blank = feeds.filter("kind = 'quote'").limit(1).select(F.lit(-1).cast("long").alias("page_id"), "url",
                                                           F.lit("<html></html>").alias("html"),
                                                           F.lit("2024-01-01").cast("timestamp").alias("fetched_at"))
    source = dealt(spark, tables.read(spark, base, "captured_pages").unionByName(blank), f"{tmp_path}/pages", 4)
    got = []
    for name, max_files in (("single", None), ("each", 1)):
        root = f"{tmp_path}/{name}"
        prices.follow_prices(spark, source, feeds, root, max_files).awaitTermination()
        before = prices.current_prices(spark, root).collect()
        prices.follow_prices(spark, source, feeds, root, max_files).awaitTermination()
        assert prices.current_prices(spark, root).count() == len(before)
        got.append(before)
        published = spark.read.schema("page_id long, key string, value string, batch int, topic string").parquet(f"{root}/messages")
        want = pages.live_quote_capture(spark, base)
        assert same([tuple(r) for r in published.select("page_id", "topic", "key", "value").collect()],
                    [tuple(r) for r in want.collect()])[0]
        rejected = spark.read.parquet(f"{root}/quarantine").select("page_id", "reason").collect()
        assert (-1, "missing_element") in [tuple(r) for r in rejected]
    assert same(*got)[0]
    assert got[0]


def test_feature_documents_equal_the_batch_features(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    source = dealt(spark, tables.read(spark, base, "messages"), f"{tmp_path}/messages", 3)
    history, feeds = tables.read(spark, base, "backfill_messages"), tables.feeds(spark, base)
    documents.follow_documents(spark, source, history, feeds, f"{tmp_path}/store", max_files=1).awaitTermination()
    stored = documents.read_documents(spark, f"{tmp_path}/store")

    merged = analytics.bars(spark, base, crawls=True)
    held = features.fluctuation_features(documents_history(spark, base))
    want = documents.feature_documents(merged, features.range_stats(held, documents.SCALED, "2023-01-01"))
    ok, why = same([tuple(r) for r in stored.collect()], [tuple(r) for r in want.collect()])
    assert ok, why
    assert stored.filter("scaled_close is not null").count() > 0


def documents_history(spark, base):
    from tickweave.operators import records, series

    typed = records.typed_messages(records.decode(tables.read(spark, base, "backfill_messages"), tables.feeds(spark, base)))
    bars, quotes = series.latest_bars_and_quotes(typed.filter("reason is null"))
    return series.merge_bars(bars, series.quotes_to_daily_bars(quotes))


def test_scaling_to_a_range(spark):
    rows = spark.createDataFrame([("a", "2022-01-03", 2.0, 5.0), ("a", "2022-01-04", 4.0, 5.0), ("a", "2023-01-02", 5.0, 9.0),
                                  ("a", "2023-01-03", None, 5.0), ("b", "2023-01-02", 1.0, 1.0)],
                                 "instrument string, day string, x double, y double").withColumn("day", F.to_date("day"))
    stats = features.range_stats(rows, ["x", "y"], "2023-01-01")
    got = {(r[0], str(r[1])): r[2:] for r in features.scale_to_range(rows, stats, ["x", "y"])
           .select("instrument", "day", "scaled_x", "scaled_y").collect()}
    assert got == {("a", "2022-01-03"): (0.0, 0.0), ("a", "2022-01-04"): (1.0, 0.0), ("a", "2023-01-02"): (1.5, 0.0),
                   ("a", "2023-01-03"): (None, 0.0), ("b", "2023-01-02"): (None, None)}


def test_quote_gaps_equal_a_plain_reading(spark, data_dir):
    import datetime as dt

    base = os.path.join(data_dir, "sf0.001")
    hour = dt.timedelta(hours=1)
    times: dict = {}
    for name, ts in messages.latest_quote_per_tick(spark, base).select("instrument", "ts").collect():
        times.setdefault(name, []).append(ts)
    busy: dict = {}
    for ts in (t for own in times.values() for t in own):
        busy.setdefault(ts.date(), set()).add(ts.replace(minute=0, second=0, microsecond=0))
    want = set()
    for name, own in times.items():
        held = {t.replace(minute=0, second=0, microsecond=0) for t in own}
        for day in {t.date() for t in own}:
            at, run = min(busy[day]), []
            while at <= max(busy[day]) + hour:
                if at in held or at > max(busy[day]):
                    if run:
                        end = run[-1] + hour
                        want.add((name, run[0], end, len(run), max((t for t in own if t < run[0]), default=None),
                                  min((t for t in own if t >= end), default=None)))
                    run = []
                else:
                    run.append(at)
                at += hour
    assert {tuple(r) for r in messages.intraday_quote_gaps(spark, base).collect()} == want
    assert want
