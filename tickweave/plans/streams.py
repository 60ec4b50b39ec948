"""Streaming jobs run to completion over the stored tables.

Each job starts its stream with ``availableNow`` into a fresh folder under the
checkpoint root, waits for it, and returns the resulting table read back in
batch, which is what a consumer of the stream's sink sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import session
from tickweave.sources import tables
from tickweave.streaming import documents, prices
from tickweave.streaming import quotes as qs


def _messages_path(base: str) -> str:
    return tables.path_of(base, "messages")


def consume_topics(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every stored message on a feed topic, read as a stream and written to a sink."""
    root = root or session.run_folder(spark, "consume-topics")
    topics = [r[0] for r in tables.read(spark, base, "feeds").filter(F.col("topic").isNotNull())
              .select("topic").distinct().collect()]
    qs.consume_topics(spark, _messages_path(base), topics, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(tables.SCHEMAS["messages"]).parquet(f"{root}/out")


def run_clean_quotes(spark: SparkSession, base: str, root: str | None = None,
                     slice_messages: int = qs.SLICE_MESSAGES) -> str:
    """Run the clean-quote stream over the messages; returns the folder holding its tables."""
    root = root or session.run_folder(spark, "clean-quotes")
    qs.clean_quotes_by_arrival(spark, _messages_path(base), tables.read(spark, base, "feeds"), root, slice_messages)
    return root


def stream_clean_quotes(spark: SparkSession, base: str) -> DataFrame:
    root = run_clean_quotes(spark, base)
    return qs.read_table(spark, root, "quotes").select("instrument", "ts", "price", "change", "pct", "seen_at", "seq")


def dedup_quote_stream(spark: SparkSession, base: str) -> DataFrame:
    root = run_clean_quotes(spark, base)
    return qs.read_table(spark, root, "quotes").select("instrument", "ts", "price", "seen_at", "seq")


def raw_quote_archive(spark: SparkSession, base: str) -> DataFrame:
    root = run_clean_quotes(spark, base)
    return qs.read_table(spark, root, "raw_quotes").select("topic", "partition", "offset", "instrument", "day",
                                                           "price", "change", "percentChange", "datetime")


def streaming_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    root = run_clean_quotes(spark, base)
    return qs.read_daily_bars(spark, f"{root}/daily_bars").select("instrument", "day", "open", "high", "low", "close",
                                                           "quotes")


def sliding_quote_volatility(spark: SparkSession, base: str) -> DataFrame:
    root = run_clean_quotes(spark, base)
    qs.sliding_volatility(spark, f"{root}/quotes", f"{root}/volatility", f"{root}/volatility-checkpoint") \
        .awaitTermination()
    return spark.read.parquet(f"{root}/volatility").select("instrument", "window_start", "quotes", "mean_price",
                                                           "sd_price", "spread")


def quote_pair_join(spark: SparkSession, base: str) -> DataFrame:
    root = run_clean_quotes(spark, base)
    qs.quote_pairs(spark, f"{root}/quotes", f"{root}/pairs", f"{root}/pairs-checkpoint").awaitTermination()
    return spark.read.schema("gold_ts timestamp, dxy_ts timestamp, gold_price decimal(18,4), "
                             "dxy_price decimal(18,4)").parquet(f"{root}/pairs")


def read_captured_pages_stream(spark: SparkSession, base: str, since=None, until=None,
                               root: str | None = None) -> DataFrame:
    """Pages of a fetch-time window read as a stream into a sink, then read back."""
    root = root or session.run_folder(spark, "pages-stream")
    s = tables.read_pages(spark, tables.path_of(base, "captured_pages"), since, until, streaming=True)
    (s.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(tables.SCHEMAS["captured_pages"]).parquet(f"{root}/out")


def _serve(spark: SparkSession, base: str, history: DataFrame, name: str, sessions: DataFrame | None = None) -> DataFrame:
    from tickweave.plans import training
    from tickweave.streaming import forecast
    root = run_clean_quotes(spark, base)
    models_folder = f"{root}/models"
    training.model_training_run(spark, base, models_folder, sessions)
    forecast.forecast_stream(spark, f"{root}/quotes", session.cut_lineage(history), models_folder,
                             f"{root}/{name}").awaitTermination()
    path = f"{root}/{name}/forecasts"
    from tickweave.sinks import store
    if not store.exists(spark, path):
        return spark.createDataFrame([], "instrument string, day date, close decimal(18,4), model string, "
                                         "prediction double, forecast_close double")
    return spark.read.parquet(path).select("instrument", "day", "close", "model", "prediction", "forecast_close")


def forecast_stream(spark: SparkSession, base: str) -> DataFrame:
    """Next-session forecasts served from the quote stream, history bars taken from running topics and full crawls."""
    from tickweave.operators import series
    from tickweave.plans import messages, training
    bars, quotes = messages.latest_bars_and_quotes(spark, base, crawls=True)
    merged = session.cut_lineage(series.merge_bars(bars, series.quotes_to_daily_bars(quotes)))
    return _serve(spark, base, bars, "forecast", training.panel_from_bars(merged))


def realtime_forecast_serving(spark: SparkSession, base: str) -> DataFrame:
    """Next-session forecasts served from the quote stream, history bars backfilled from history pages."""
    from tickweave.plans import pages
    return _serve(spark, base, pages.history_backfill(spark, base), "serving")


def live_price_table(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The current price of every instrument after following all captured quote pages."""
    root = root or session.run_folder(spark, "live-prices")
    prices.follow_prices(spark, tables.path_of(base, "captured_pages"), tables.feeds(spark, base), root).awaitTermination()
    return prices.current_prices(spark, root)


def stream_feature_store(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Feature documents per instrument and day after following all messages, with full history crawls held before."""
    root = root or session.run_folder(spark, "feature-store")
    documents.follow_documents(spark, _messages_path(base), tables.read(spark, base, "backfill_messages"),
                               tables.feeds(spark, base), root).awaitTermination()
    return documents.read_documents(spark, root)
