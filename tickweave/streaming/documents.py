"""Feature documents, one per instrument and day, kept up to date from the message stream.

A micro-batch stores the bars and quotes it brings under its own id.  Quotes are kept by day, so that only the days it
touches are rolled up again.  Then the documents of its instruments are derived anew from their daily series, because a
late or revised bar also changes later days; that series grows with the calendar, not with the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import session
from tickweave.operators import features, records, series
from tickweave.sinks import store
from tickweave.sources import tables

HISTORY = -1  # stands for the batch id of the messages held before the stream starts
SCALED = ("close", "ret", "range")
PRICES = "open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4)"
BARS = f"instrument string, day date, {PRICES}, volume bigint, pct decimal(18,4), seen_at timestamp, seq bigint, batch int"
TICKS = ("instrument string, ts timestamp, price decimal(18,4), change decimal(18,4), pct decimal(18,4), "
         "seen_at timestamp, seq bigint, batch int, day date")
LIVE = f"instrument string, day date, {PRICES}, last_ts timestamp, batch int"
COLUMNS = ["_id", "instrument", "day", "close", "change", "ret", "range", "ma_5", "vol_5", "month", "weekday", "gap_days",
           *[f"scaled_{c}" for c in SCALED]]


def feature_documents(bars: DataFrame, stats: DataFrame) -> DataFrame:
    """Documents of complete daily series, scaled by stored statistics (see :func:`features.range_stats`)."""
    rows = features.rolling_features(features.fluctuation_features(bars), (5,)).select("*", *features.calendar_columns())
    key = F.concat_ws("|", "instrument", F.date_format("day", "yyyy-MM-dd")).alias("_id")
    return features.scale_to_range(rows, stats, SCALED).select(key, *COLUMNS[1:])


def document_batch(batch: DataFrame, batch_id: int, feeds: DataFrame, root: str, fit_before: str) -> None:
    """Bring the documents under ``root`` up to date with a micro-batch of messages."""
    spark = batch.sparkSession
    typed = session.cut_lineage(records.typed_messages(records.decode(batch, feeds)))
    (typed.filter(F.col("reason").isNotNull()).select(*records.REJECTED_COLUMNS)
     .write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}"))
    bars, quotes = series.latest_bars_and_quotes(typed.filter(F.col("reason").isNull()))
    bars.write.mode("overwrite").parquet(f"{root}/bars/batch={batch_id}")
    (store.by_size(quotes.withColumn("day", F.to_date("ts")), ["day"]).write.mode("overwrite").partitionBy("day")
     .parquet(f"{root}/ticks/batch={batch_id}"))
    ticks = spark.read.schema(TICKS).parquet(f"{root}/ticks")
    days = [r[0] for r in ticks.filter(F.col("batch") == batch_id).select("day").distinct().collect()]
    live = series.quotes_to_daily_bars(series.latest_quote_per_tick(ticks.filter(F.col("day").isin(days))))
    (live.select("instrument", "day", "open", "high", "low", "close", "last_ts")
     .write.mode("overwrite").parquet(f"{root}/live/batch={batch_id}"))

    stored = spark.read.schema(BARS).parquet(f"{root}/bars")
    live = spark.read.schema(LIVE).parquet(f"{root}/live")
    touched = (stored.select("instrument", "batch").unionByName(live.select("instrument", "batch"))
               .filter(F.col("batch") == batch_id).select("instrument").distinct())
    live = series.keep_latest(live, ["instrument", "day"], ["batch"], ["open", "high", "low", "close", "last_ts"])
    merged = session.cut_lineage(store.join_null_safe(
        series.merge_bars(series.latest_bar_per_day(stored), live), touched, ["instrument"], "left_semi"))
    if batch_id == HISTORY:
        stats = features.range_stats(features.fluctuation_features(merged), SCALED, fit_before)
        stats.write.mode("overwrite").parquet(f"{root}/scaling")
    documents = feature_documents(merged, spark.read.parquet(f"{root}/scaling"))
    store.upsert(documents.withColumn("batch", F.lit(batch_id)), f"{root}/documents", ["_id"], ["batch"], ["instrument"])


def follow_documents(spark: SparkSession, source: str, history: DataFrame, feeds: DataFrame, root: str,
                     max_files: int | None = None, fit_before: str = "2023-01-01"):
    """Start the stream over stored messages; ``history`` holds the messages known beforehand.

    The scaling statistics come from ``history`` alone, on days before ``fit_before``, and stay in ``root/scaling`` for
    scoring.  A call with the same ``root`` goes on from its checkpoint.
    """
    if not store.exists(spark, f"{root}/checkpoint"):
        document_batch(history, HISTORY, feeds, root, fit_before)

    def run(batch: DataFrame, batch_id: int) -> None:
        document_batch(batch, batch_id, feeds, root, fit_before)

    return (tables.read_stream(spark, source, "messages", max_files).writeStream.foreachBatch(run)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents").select(*COLUMNS)
