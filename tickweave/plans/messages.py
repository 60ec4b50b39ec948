"""Jobs over stored topic messages: decoding, typing, validation, deduplication and
daily bars, up to the single daily series per instrument that the features use.

Each job takes the folder that holds the tables and returns a DataFrame with the
columns its consumers rely on.  Intermediate steps are plain functions so that
later jobs compose them instead of re-implementing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import session
from tickweave.operators import records, series
from tickweave.sinks import store
from tickweave.sources import tables

BAR_COLUMNS = ["instrument", "day", "open", "high", "low", "close", "volume", "pct"]


def decoded(spark: SparkSession, base: str, crawls: bool = False) -> DataFrame:
    """Every message with its feed, error code, raw fields and arrival order."""
    return records.decode(tables.messages(spark, base, crawls), tables.feeds(spark, base))


def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    return records.decode_messages(tables.messages(spark, base), tables.feeds(spark, base))


def typed_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Typed quote messages with their first rejection reason."""
    return records.with_reason(records.typed_quote_messages(decoded(spark, base)), records.quote_reason())


def typed_bars(spark: SparkSession, base: str, crawls: bool = False) -> DataFrame:
    """Typed history messages with their first rejection reason."""
    return records.with_reason(records.typed_history_messages(decoded(spark, base, crawls)), records.bar_reason())


def type_quote_records(spark: SparkSession, base: str) -> DataFrame:
    return typed_quotes(spark, base).select("topic", "partition", "offset", "instrument", "ts", "price",
                                            "change", "pct", "error")


def type_history_records(spark: SparkSession, base: str) -> DataFrame:
    return typed_bars(spark, base).select("topic", "partition", "offset", "instrument", "day", "open", "high",
                                          "low", "close", "volume", "pct", "error")


def split_valid_bars(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed history messages with their first rejection reason; rejected rows also go to a quarantine table."""
    rows = typed_bars(spark, base).select("topic", "partition", "offset", "instrument", "day", "close", "reason",
                                          "seen_at")
    path = quarantine_path or f"{session.run_folder(spark, 'bar-quarantine')}/rejected"
    rows.filter(F.col("reason").isNotNull()).write.mode("append").parquet(path)
    return rows.drop("seen_at")


def split_valid_quotes(spark: SparkSession, base: str) -> DataFrame:
    return typed_quotes(spark, base).select("topic", "partition", "offset", "instrument", "ts", "price",
                                            "reason")


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected message: decoding errors and failed quote or history validation, from one scan."""
    return (records.typed_messages(decoded(spark, base)).filter(F.col("reason").isNotNull())
            .select(*records.REJECTED_COLUMNS))


def valid_bars(spark: SparkSession, base: str, before=None, since=None) -> DataFrame:
    """Valid typed history bars with ``seen_at`` and ``seq``, optionally for an arrival range."""
    b = typed_bars(spark, base).filter(F.col("reason").isNull())
    if before is not None:
        b = b.filter(F.col("seen_at") < F.lit(before).cast("timestamp"))
    if since is not None:
        b = b.filter(F.col("seen_at") >= F.lit(since).cast("timestamp"))
    return b


def valid_quotes(spark: SparkSession, base: str) -> DataFrame:
    return typed_quotes(spark, base).filter(F.col("reason").isNull())


def latest_bar_per_day(spark: SparkSession, base: str) -> DataFrame:
    return series.latest_bar_per_day(valid_bars(spark, base))


def latest_quote_per_tick(spark: SparkSession, base: str) -> DataFrame:
    return series.latest_quote_per_tick(valid_quotes(spark, base))


def quotes_to_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    return series.quotes_to_daily_bars(latest_quote_per_tick(spark, base))


def hourly_quote_bars(spark: SparkSession, base: str) -> DataFrame:
    return series.hourly_bars(latest_quote_per_tick(spark, base))


def latest_bars_and_quotes(spark: SparkSession, base: str, crawls: bool = False) -> tuple[DataFrame, DataFrame]:
    """The latest capture of every history bar and every quote, from one scan of the messages."""
    typed = records.typed_messages(decoded(spark, base, crawls))
    latest = series.latest_captures(typed.filter(F.col("reason").isNull()))
    # Stored, since Spark does not always share one scan between the bars, the quotes and their further readers.
    return series.bars_and_quotes(session.cut_lineage(latest))


def merged_bars(spark: SparkSession, base: str, crawls: bool = False) -> DataFrame:
    """One daily series per instrument from history messages and live quotes (one scan of the messages)."""
    bars, quotes = latest_bars_and_quotes(spark, base, crawls)
    return series.merge_bars(bars, series.quotes_to_daily_bars(quotes))


def merge_history_and_live_bars(spark: SparkSession, base: str) -> DataFrame:
    return merged_bars(spark, base)


def weekly_bars(spark: SparkSession, base: str) -> DataFrame:
    return series.weekly_bars(merged_bars(spark, base))


def intraday_quote_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of trading hours in which an instrument that was quoted that day has no quote."""
    return series.quote_gaps(valid_quotes(spark, base))


def quote_burst_sessions(spark: SparkSession, base: str) -> DataFrame:
    return series.activity_sessions(latest_quote_per_tick(spark, base), gap_seconds=600)


def quote_tape(spark: SparkSession, base: str, path: str | None = None, page_rows: int = 10_000) -> DataFrame:
    """All clean quotes in time order, numbered and cut into pages; each page is a folder of its own below ``path``."""
    path = path or f"{session.run_folder(spark, 'tape')}/pages"
    # Written once: the numbers come from two passes over the same quotes.
    quotes = session.cut_lineage(latest_quote_per_tick(spark, base).select("ts", "instrument", "price"))
    tape = series.numbered(quotes, "ts", ["instrument"])
    page = F.floor((F.col("position") - 1) / page_rows) + 1
    store.by_size(tape.withColumn("page", page), ["page"]).sortWithinPartitions("page", "position").write.mode(
        "overwrite").partitionBy("page").parquet(path)
    schema = "position long, ts timestamp, instrument string, price decimal(18,4), page long"
    return spark.read.schema(schema).parquet(path).select("position", "page", "ts", "instrument", "price")


def bar_revision_audit(spark: SparkSession, base: str) -> DataFrame:
    return series.revision_audit(valid_bars(spark, base))


def dedup_quotes(spark: SparkSession, base: str, delay_seconds: int = 3600) -> DataFrame:
    """Every first arrival of a valid (instrument, ts), flagged ``kept`` unless it came too late.

    The typed quotes are read twice, so they are written to the checkpoint folder once; the messages are scanned once.
    """
    quotes = valid_quotes(spark, base).select("instrument", "ts", "price", "change", "pct", "seen_at", "seq")
    return series.first_arrival_dedup(session.cut_lineage(quotes), delay_seconds)


def dedup_quote_stream_batch(spark: SparkSession, base: str) -> DataFrame:
    """The quotes a streaming deduplication with a one-hour delay keeps, computed in batch."""
    d = dedup_quotes(spark, base)
    return d.filter("kept").select("instrument", "ts", "price", "seen_at", "seq")


def late_quote_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Valid quotes that the streaming deduplication dropped as late."""
    d = dedup_quotes(spark, base)
    behind = (F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("ts"))) / 1e6
    return d.filter(~F.col("kept")).select("instrument", "ts", "price", F.col("seen_at").alias("arrived"),
                                           behind.alias("behind"))

