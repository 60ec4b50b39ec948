"""One daily price series per instrument from everything collected: pages, topic messages and standalone archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import session
from tickweave.operators import series
from tickweave.plans import archive, messages, pages
from tickweave.sinks import store
from tickweave.sources import archive as archive_files
from tickweave.sources import tables

SOURCES = ("archives", "pages", "messages")  # of bars seen at the same time the last one's counts
PRICES = ("open", "high", "low", "close")


def collected_bars(spark: SparkSession, base: str) -> DataFrame:
    """Typed history rows of every source, rejected ones with their reason; path, major and minor order rows that were
    seen at the same time."""
    def part(rows: DataFrame, source: str, seen_at: str, path, major, minor) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), "instrument", "day", *PRICES, "volume", "pct",
                           F.col(seen_at).alias("seen_at"), path.cast("string").alias("path"),
                           major.cast("long").alias("major"), minor.cast("long").alias("minor"), "reason")

    none = F.lit(None)
    files = archive_files.read_json_archive(tables.read(spark, base, "archive_files"))
    return (part(pages.history_rows(spark, base), "pages", "fetched_at", none, F.col("page_id"), -F.col("row_no"))
            .unionByName(part(messages.typed_bars(spark, base, crawls=True), "messages", "seen_at", none, F.col("seq"), none))
            .unionByName(part(archive.history_rows(files, tables.feeds(spark, base)), "archives", "modified_at",
                              F.col("path"), F.col("pos"), none)))


def unify(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """The newest bar of each instrument and day with its source, and how many sources and different closes there are.

    ``starts`` holds each instrument's first day of interest.  Values are never filled from another source.
    """
    begin = F.coalesce("start_date", F.lit(pages.DEFAULT_START).cast("date"))
    rows = rows.filter(F.col("reason").isNull()).join(starts, "instrument", "left").filter(F.col("day") >= begin)
    each = series.keep_latest(rows, ["source", "instrument", "day"], ["seen_at", "path", "major", "minor"],
                              list(series.BAR_VALUES))
    rank = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    best = F.max(F.struct("seen_at", rank.alias("rank"), "source", *PRICES, "volume")).alias("best")
    return (each.groupBy("instrument", "day")
            .agg(best, F.count(F.lit(1)).cast("int").alias("sources"), F.count_distinct("close").cast("int").alias("closes"))
            .select("instrument", "day", *[F.col(f"best.{c}") for c in (*PRICES, "volume", "source", "seen_at")],
                    "sources", "closes"))


def unified_daily_bars(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Upsert the unified series into the store below ``root`` (a fresh run folder by default) and return what it holds.

    Rejected rows of the run go to a folder of their own, with source and reason.
    """
    root = root or session.run_folder(spark, "daily-bars")
    rows = session.cut_lineage(collected_bars(spark, base))
    rows.filter(F.col("reason").isNotNull()).write.parquet(f"{session.run_folder(spark, 'daily-bars-quarantine')}/rejected")
    starts = (tables.read(spark, base, "feeds").filter(F.col("kind") == "history").groupBy("instrument")
              .agg(F.min("start_date").alias("start_date")))
    store.upsert(unify(rows, starts), f"{root}/bars", ["instrument", "day"], ["seen_at"], ["instrument"])
    return spark.read.parquet(f"{root}/bars").select("instrument", "day", *PRICES, "volume", "source", "seen_at", "sources",
                                                    "closes")


def bars_rebuild_diff(spark: SparkSession, base: str) -> DataFrame:
    """Every bar that would be added, removed or changed if the unified series replaced the one built from topics alone."""
    valid = messages.typed_bars(spark, base, crawls=True).filter(F.col("reason").isNull())
    changes = series.difference(series.latest_bar_per_day(valid), unified_daily_bars(spark, base), ["instrument", "day"],
                                [*PRICES, "volume"])
    return changes.select("instrument", "day", "change", "fields", F.col("old.close").alias("old_close"),
                          F.col("new.close").alias("new_close"))
