"""Sinks: idempotent upserts, document replays, archive appends and snapshots, message sink round trips."""

import datetime as dt
import os
import tempfile

from tickweave.plans import documents
from tickweave.sinks import store

SCHEMA = "instrument string, day date, close double, seen_at timestamp, seq long"
T = dt.datetime(2024, 1, 1)


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_upsert_keeps_newest_and_replays_change_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "bars")
    first = [("a", dt.date(2024, 1, 2), 1.0, T, 1), ("b", dt.date(2024, 1, 2), 2.0, T, 2)]
    assert store.upsert(rows(spark, first), path, ["instrument", "day"], ["seen_at", "seq"], ["instrument"]) == 2
    assert store.upsert(rows(spark, first), path, ["instrument", "day"], ["seen_at", "seq"], ["instrument"]) == 0
    older = [("a", dt.date(2024, 1, 2), 9.0, T - dt.timedelta(days=1), 9)]
    assert store.upsert(rows(spark, older), path, ["instrument", "day"], ["seen_at", "seq"], ["instrument"]) == 0
    newer = [("a", dt.date(2024, 1, 2), 3.0, T + dt.timedelta(hours=1), 3), ("a", dt.date(2024, 1, 3), 4.0, T, 4)]
    assert store.upsert(rows(spark, newer), path, ["instrument", "day"], ["seen_at", "seq"], ["instrument"]) == 2
    got = sorted((r["instrument"], r["day"], r["close"]) for r in spark.read.parquet(path).collect())
    assert got == [("a", dt.date(2024, 1, 2), 3.0), ("a", dt.date(2024, 1, 3), 4.0), ("b", dt.date(2024, 1, 2), 2.0)]


def test_documents_replay(spark, sf01):
    path = os.path.join(tempfile.mkdtemp(prefix="docs-"), "bars")
    docs = documents.upsert_bar_documents(spark, sf01, path)
    n = docs.count()
    assert n == docs.select("_id").distinct().count()
    before = sorted(map(tuple, spark.read.parquet(path).collect()))
    documents.upsert_bar_documents(spark, sf01, path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == before


def test_sync_equals_latest_over_all_messages(spark, sf01):
    from tickweave.plans import messages
    got = sorted(map(tuple, documents.bars_document_sync(spark, sf01).collect()))
    want = sorted(map(tuple, messages.latest_bar_per_day(spark, sf01).select("instrument", "day", "close", "seen_at",
                                                                             "seq").collect()))
    assert got == want


def test_published_messages_round_trip(spark, sf01):
    folder = os.path.join(tempfile.mkdtemp(prefix="pub-"), "m")
    m = spark.read.parquet(os.path.join(sf01, "messages.parquet")).select("topic", "key", "value")
    store.publish_messages(m, "parquet", folder)
    store.publish_messages(m, "parquet", folder)
    back = store.read_published(spark, folder)
    assert back.count() == 2 * m.count()
    assert back.subtract(m).count() == 0


def test_upsert_keeps_rows_of_a_null_partition(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-null-"), "bars")
    first = [(None, dt.date(2024, 1, 2), 1.0, T, 1), (None, dt.date(2024, 1, 3), 2.0, T, 2)]
    store.upsert(rows(spark, first), path, ["instrument", "day"], ["seen_at", "seq"], ["instrument"])
    newer = [(None, dt.date(2024, 1, 3), 5.0, T + dt.timedelta(hours=1), 3)]
    assert store.upsert(rows(spark, newer), path, ["instrument", "day"], ["seen_at", "seq"], ["instrument"]) == 1
    got = sorted((r["day"], r["close"]) for r in spark.read.parquet(path).collect())
    assert got == [(dt.date(2024, 1, 2), 1.0), (dt.date(2024, 1, 3), 5.0)]
    assert store.upsert(rows(spark, newer), path, ["instrument", "day"], ["seen_at", "seq"], ["instrument"]) == 0


def test_upsert_leaves_other_partitions_unread(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-part-"), "bars")
    first = [("a", dt.date(2024, 1, 2), 1.0, T, 1), ("b", dt.date(2024, 1, 2), 2.0, T, 2)]
    store.upsert(rows(spark, first), path, ["instrument", "day"], ["seen_at", "seq"], ["instrument"])
    # Deliberately damaged for the test: reading this partition would fail.
    with open(os.path.join(path, "instrument=b", "part-damaged.parquet"), "w") as f:
        f.write("not a Parquet file")
    newer = [("a", dt.date(2024, 1, 2), 3.0, T + dt.timedelta(hours=1), 3)]
    assert store.upsert(rows(spark, newer), path, ["instrument", "day"], ["seen_at", "seq"], ["instrument"]) == 1
    assert [r["close"] for r in spark.read.parquet(os.path.join(path, "instrument=a")).collect()] == [3.0]
