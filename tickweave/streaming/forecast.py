"""Forecast serving from the clean-quote stream.

Per micro-batch of kept quotes: the live daily bars are updated, the target's
features are rebuilt with the batch feature code over the trailing sessions
only (one row per session, so the work per batch does not grow with history),
the latest session of each changed day is scored with a saved model, and the
forecasts are upserted by (instrument, day).  Training and serving share the
feature code, so a served feature equals the trained one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.operators import models, series
from tickweave.plans import training
from tickweave.sinks import store
from tickweave.streaming import quotes as qs

# Sessions of each instrument kept before the first scored day: the longest rolling window (20) plus lags and holidays.
TRAILING_SESSIONS = 60

KEPT_SCHEMA = ("instrument string, ts timestamp, price decimal(18,4), change decimal(18,4), pct decimal(18,4), "
               "seen_at timestamp, seq bigint, batch int")


def score_batch(kept: DataFrame, batch_id: int, history: DataFrame, model, model_name: str, root: str,
                target: str = training.TARGET) -> None:
    spark = kept.sparkSession
    if kept.limit(1).count() == 0:
        return
    qs.update_daily_bars(kept, f"{root}/live_bars", batch_id)
    touched = kept.filter(F.col("instrument") == target).select(F.to_date("ts").alias("day")).distinct()
    days = [r[0] for r in touched.collect()]
    if not days:
        return
    live = qs.read_daily_bars(spark, f"{root}/live_bars").withColumn("seen_at", F.col("last_ts"))
    known = F.col("day") <= F.lit(max(days))
    bars = series.merge_bars(history.filter(known), live.filter(known).select(
        "instrument", "day", "open", "high", "low", "close", "last_ts"))
    # Sessions, not calendar days: a sparse series keeps its lags.
    before = F.row_number().over(Window.partitionBy("instrument", F.col("day") < F.lit(min(days))).orderBy(F.desc("day")))
    bars = (bars.withColumn("_before", before)
            .filter((F.col("day") >= F.lit(min(days))) | (F.col("_before") <= TRAILING_SESSIONS)).drop("_before"))
    p = training.panel_from_bars(bars).filter(F.col("day").isin(days))
    for c in models.FEATURES:
        p = p.filter(F.col(c).isNotNull())
    if model is None:
        scored = p.withColumn("prediction", F.lit(0.0))
    else:
        scored = model.transform(p)
    out = scored.select("instrument", "day", "close", F.lit(model_name).alias("model"),
                        F.col("prediction").cast("double").alias("prediction"),
                        models.forecast(F.col("prediction").cast("double")).alias("forecast_close"),
                        F.lit(batch_id).alias("batch"))
    store.upsert(out, f"{root}/forecasts", ["instrument", "day"], ["batch"], ["instrument"])


def forecast_stream(spark: SparkSession, quotes_path: str, history: DataFrame, model_folder: str, root: str):
    """Start the serving stream over kept quotes in ``quotes_path``; forecasts go to ``root/forecasts``."""
    metrics = spark.read.parquet(f"{model_folder}/metrics")
    chosen = metrics.filter("selected").select("model").first()
    name = chosen[0] if chosen else "no_change"
    model = None if name == "no_change" else training.load_model(spark, model_folder, name)
    hist = history.select("instrument", "day", "open", "high", "low", "close", "volume", "seen_at")

    def run(batch: DataFrame, batch_id: int) -> None:
        score_batch(batch, batch_id, hist, model, name, root)

    stream = spark.readStream.schema(KEPT_SCHEMA).parquet(quotes_path)
    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())
