"""End-to-end jobs that write: reruns leave stores unchanged, archives only grow, forecasts are keyed."""

import os
import tempfile

from pyspark.sql import functions as F

from tickweave.plans import pages, streams


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(root, n)
            with open(p, "rb") as fh:
                out[p] = fh.read()
    return out


def test_history_backfill_rerun_changes_nothing(spark, sf01):
    root = tempfile.mkdtemp(prefix="backfill-")
    first = sorted(map(tuple, pages.history_backfill(spark, sf01, root).collect()))
    bars_files = _files(os.path.join(root, "bars"))
    second = sorted(map(tuple, pages.history_backfill(spark, sf01, root).collect()))
    assert first == second
    assert _files(os.path.join(root, "bars")) == bars_files
    assert len(first) == len({(r[0], r[1]) for r in first})
    assert spark.read.parquet(os.path.join(root, "quarantine")).filter("reason is null").count() == 0


def test_standalone_archive_only_adds_files(spark, sf01):
    root = tempfile.mkdtemp(prefix="standalone-")
    n = pages.standalone_history_archive(spark, sf01, root).count()
    before = _files(os.path.join(root, "archive"))
    pages.standalone_history_archive(spark, sf01, root)
    after = _files(os.path.join(root, "archive"))
    assert all(after.get(p) == data for p, data in before.items())
    back = spark.read.json(os.path.join(root, "archive"))
    assert back.count() == 2 * n


def test_served_forecasts_are_keyed_and_consistent(spark, data_dir):
    f = streams.realtime_forecast_serving(spark, os.path.join(data_dir, "odd"))
    rows = f.collect()
    assert len(rows) == len({(r["instrument"], r["day"]) for r in rows})
    for r in rows:
        c = float(r["close"])
        assert abs(r["forecast_close"] - (c + abs(c) * r["prediction"])) < 1e-6 * max(1.0, abs(c))
    assert f.filter(F.col("model").isNull()).count() == 0
