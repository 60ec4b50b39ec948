"""Feature and analysis jobs over the merged daily series built from messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import session
from tickweave.operators import analysis, audits, features
from tickweave.plans import messages as msg
from tickweave.sources import tables

FLUCT_COLUMNS = ["instrument", "day", "close", "change", "ret", "log_ret", "range", "ret_lag_1", "ret_lag_2",
                 "ret_lag_3", "ret_lag_5"]


def bars(spark: SparkSession, base: str, crawls: bool = False) -> DataFrame:
    """The merged daily series, written once to the checkpoint folder.

    It holds one row per instrument and day, so its size is bounded by the
    instruments and the calendar, not by the captures; the jobs below read it
    several times without scanning the messages again.
    """
    return session.cut_lineage(msg.merged_bars(spark, base, crawls))


def fluct(spark: SparkSession, base: str, merged: DataFrame | None = None) -> DataFrame:
    """Merged bars with fluctuation features (all bar columns kept)."""
    return features.fluctuation_features(merged if merged is not None else msg.merged_bars(spark, base))


def fluctuation_features(spark: SparkSession, base: str) -> DataFrame:
    return fluct(spark, base).select(*FLUCT_COLUMNS)


def rolling_features(spark: SparkSession, base: str) -> DataFrame:
    r = features.rolling_features(fluct(spark, base))
    return r.select("instrument", "day", "ma_5", "min_5", "max_5", "vol_5", "ma_20", "min_20", "max_20", "vol_20")


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    return features.calendar_features(msg.merged_bars(spark, base))


def scale_features(spark: SparkSession, base: str, stats_path: str | None = None) -> DataFrame:
    """Z-scores of ret and range; statistics stored under the run folder for reuse at scoring."""
    path = stats_path or f"{session.run_folder(spark, 'scaling')}/stats"
    scaled, _ = features.scale_features(fluct(spark, base), ("ret", "range"), "2023-01-01", path)
    return scaled.select("instrument", "day", "z_ret", "z_range")


def aligned(spark: SparkSession, base: str, target: str = "gold", factors=features.FACTORS,
            tolerance: int = 5, merged: DataFrame | None = None) -> DataFrame:
    mb = merged if merged is not None else msg.merged_bars(spark, base)
    return features.align_factors(mb, target, factors, tolerance)


def align_factors(spark: SparkSession, base: str) -> DataFrame:
    return aligned(spark, base)


def target_ret(spark: SparkSession, base: str, target: str = "gold", merged: DataFrame | None = None) -> DataFrame:
    return fluct(spark, base, merged).filter(F.col("instrument") == target).select("day", "ret")


def _aligned_with_ret(spark: SparkSession, base: str):
    mb = bars(spark, base)
    return aligned(spark, base, merged=mb), target_ret(spark, base, merged=mb)


def factor_influence(spark: SparkSession, base: str) -> DataFrame:
    return analysis.factor_influence(*_aligned_with_ret(spark, base), "gold")


def monthly_trend_summary(spark: SparkSession, base: str) -> DataFrame:
    return analysis.trend_summary(fluct(spark, base), "month")


def pairwise_return_correlation(spark: SparkSession, base: str) -> DataFrame:
    names = [r[0] for r in tables.read(spark, base, "feeds").filter(F.col("instrument").isNotNull())
             .select("instrument").distinct().collect()]
    return analysis.pairwise_return_correlation(fluct(spark, base), names)


def rolling_factor_correlation(spark: SparkSession, base: str) -> DataFrame:
    return analysis.rolling_factor_correlation(*_aligned_with_ret(spark, base))


def rolling_beta(spark: SparkSession, base: str) -> DataFrame:
    return analysis.rolling_beta(fluct(spark, base), "spx")


def lead_lag_correlation(spark: SparkSession, base: str) -> DataFrame:
    return analysis.lead_lag_correlation(*_aligned_with_ret(spark, base))


def return_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return analysis.return_quantiles(fluct(spark, base))


def historical_value_at_risk(spark: SparkSession, base: str) -> DataFrame:
    return analysis.historical_value_at_risk(fluct(spark, base))


def max_drawdown_by_year(spark: SparkSession, base: str) -> DataFrame:
    return analysis.max_drawdown_by_year(msg.merged_bars(spark, base))


def moving_average_crossovers(spark: SparkSession, base: str) -> DataFrame:
    return analysis.moving_average_crossovers(msg.merged_bars(spark, base))


def daily_top_movers(spark: SparkSession, base: str) -> DataFrame:
    return analysis.daily_top_movers(fluct(spark, base))


def new_52_week_highs(spark: SparkSession, base: str) -> DataFrame:
    return analysis.new_highs(msg.merged_bars(spark, base), 250)


def return_distribution_moments(spark: SparkSession, base: str) -> DataFrame:
    return analysis.return_moments(fluct(spark, base))


def price_spike_flags(spark: SparkSession, base: str) -> DataFrame:
    return analysis.price_spike_flags(fluct(spark, base))


def missing_session_gaps(spark: SparkSession, base: str) -> DataFrame:
    return analysis.missing_session_gaps(msg.latest_bar_per_day(spark, base))


def quote_history_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return analysis.reconcile_quotes_with_history(msg.latest_bar_per_day(spark, base),
                                                  msg.quotes_to_daily_bars(spark, base))


def offset_gap_audit(spark: SparkSession, base: str) -> DataFrame:
    return audits.offset_gaps(tables.messages(spark, base))


def message_redelivery_audit(spark: SparkSession, base: str) -> DataFrame:
    return audits.redelivery_audit(tables.messages(spark, base))


def stale_feeds(spark: SparkSession, base: str) -> DataFrame:
    return audits.stale_feeds(tables.messages(spark, base), tables.feeds(spark, base))


def message_key_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return audits.key_mismatch(msg.decoded(spark, base))


def reject_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    return audits.reject_summary(msg.quarantine(spark, base))


def distinct_ticks_approx(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Distinct quote times per topic and UTC day from mergeable HLL sketches.

    Small counts stay exact because the sketch keeps the hashed keys until it fills.
    """
    m = tables.messages(spark, base)
    return (m.groupBy("topic", F.to_date("timestamp").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_k)).alias("ticks"),
                 F.count(F.lit(1)).alias("messages")))


def capture_latency_percentiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate delay percentiles (seconds) between quote time and broker arrival per instrument."""
    q = msg.typed_quotes(spark, base).filter(F.col("error").isNull() & F.col("ts").isNotNull())
    delay = (F.unix_micros("seen_at") - F.unix_micros("ts")) / 1e6
    g = (q.select("instrument", delay.alias("delay")).groupBy("instrument")
         .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("_p")))
    return g.select("instrument", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                    F.col("_p")[2].alias("p99"))


def cross_source_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per instrument and UTC day: which capture sources hold data, and how many."""
    from tickweave.plans import archive, pages
    hist = msg.latest_bar_per_day(spark, base).select("instrument", "day")
    quotes = msg.latest_quote_per_tick(spark, base).select("instrument", F.to_date("ts").alias("day"))
    page_days = pages.quote_page_days(spark, base)
    api_days = archive.api_quote_ingest(spark, base).select("instrument", F.to_date("ts").alias("day"))
    return audits.source_coverage({"has_history": hist, "has_quotes": quotes, "has_pages": page_days,
                                   "has_api": api_days})


def momentum_quintiles(spark: SparkSession, base: str) -> DataFrame:
    """Next-session return by fifth of the past month's return, over all history."""
    return analysis.momentum_groups(features.fluctuation_features(msg.merged_bars(spark, base, crawls=True)))


def ewma_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Current risk of every instrument, in which recent sessions count most, over all history."""
    return analysis.weighted_volatility(features.fluctuation_features(msg.merged_bars(spark, base, crawls=True)))


def gold_price_by_currency(spark: SparkSession, base: str) -> DataFrame:
    """Gold's daily price in every currency with a dollar rate, each move split into gold's and the rate's."""
    rates = tables.instruments(spark, base).filter("unit = 'units per USD'").select("instrument", "currency")
    names = [r["instrument"] for r in rates.collect()]
    merged = bars(spark, base, crawls=True)
    priced = analysis.priced_in(features.align_factors(merged, "gold", names))
    return priced.join(session.small(rates), F.col("factor") == F.col("instrument")).select(
        "instrument", "currency", "day", F.col("close").alias("gold_close"), F.col("factor_close").alias("rate_close"),
        "price", "ret", F.col("price_ret").alias("gold_ret"), F.col("rate_ret").alias("fx_ret"))
