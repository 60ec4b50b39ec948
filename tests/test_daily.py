"""The unified daily series: which source counts, and how the sources agree.  All bars are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickweave.plans import daily
from tickweave.sources import tables

D1, D2, OLD = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2014, 1, 2)
T1, T2 = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6)


def row(source, day, close, seen_at, path=None, major=0, minor=None, reason=None, instrument="gold"):
    return (source, instrument, day, None, None, None, Decimal(close), None, None, seen_at, path, major, minor, reason)


def test_the_newest_bar_counts_and_sources_are_compared(spark):
    schema = ("source string, instrument string, day date, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
              "close decimal(18,4), volume long, pct decimal(18,4), seen_at timestamp, path string, major long, minor long, "
              "reason string")
    rows = spark.createDataFrame([
        row("pages", D1, "1", T1, minor=-2), row("pages", D1, "2", T1, minor=-1),  # the page's first row counts
        row("messages", D1, "3", T1), row("archives", D1, "3", T1, "b"),
        row("archives", D2, "5", T2, "a"), row("messages", D2, "5", T1), row("messages", D2, "9", T2, reason="bad_number"),
        row("pages", OLD, "7", T2), row("pages", OLD, "7", T2, instrument="oil")], schema)
    starts = spark.createDataFrame([("gold", None), ("oil", dt.date(2010, 1, 1))], "instrument string, start_date date")
    got = {(r["instrument"], r["day"]): (int(r["close"]), r["source"], r["sources"], r["closes"])
           for r in daily.unify(rows, starts).collect()}
    assert got == {("gold", D1): (3, "messages", 3, 2), ("gold", D2): (5, "archives", 2, 1), ("oil", OLD): (7, "pages", 1, 1)}


def test_a_second_run_changes_nothing(spark, sf001, tmp_path):
    first = sorted(map(tuple, daily.unified_daily_bars(spark, sf001, str(tmp_path)).collect()), key=str)
    files = sorted(p.name for p in tmp_path.rglob("*.parquet"))
    again = sorted(map(tuple, daily.unified_daily_bars(spark, sf001, str(tmp_path)).collect()), key=str)
    assert first == again and files == sorted(p.name for p in tmp_path.rglob("*.parquet"))
    starts = tables.read(spark, sf001, "feeds").filter("kind = 'history'").select("instrument", "start_date")
    store = spark.read.parquet(f"{tmp_path}/bars").join(starts, "instrument")
    assert store.filter(F.col("day") < F.coalesce("start_date", F.lit("2015-01-01").cast("date"))).count() == 0
