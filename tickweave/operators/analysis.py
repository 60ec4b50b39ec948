"""Market analysis over daily series: influence of factors, trends, correlations,
risk measures and technical signals.

Inputs are bars or fluctuation features (one row per instrument and day).  All
statistics are built-in aggregates or window frames partitioned by instrument or
factor; correlations come from covariance so that a constant series gives null
instead of an error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.operators.features import by_instrument, safe_ratio


def _corr(x: Column, y: Column) -> Column:
    """Pearson correlation from sample covariance; null when a deviation is 0 or undefined."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))


def _pairs_only(x: Column, y: Column) -> tuple[Column, Column]:
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def factor_influence(align: DataFrame, target_ret: DataFrame, target: str = "gold") -> DataFrame:
    """Per factor: pair count, correlation and slope of the target's ret on factor_ret."""
    j = align.join(target_ret.select("day", "ret"), on="day", how="left")
    x, y = _pairs_only(F.col("factor_ret"), F.col("ret"))
    n = F.count(x)
    var_x = F.var_samp(x)
    return (j.groupBy("factor")
            .agg(n.alias("n"), F.when(n >= 2, _corr(y, x)).alias("corr"),
                 F.when((n >= 2) & (var_x > 0), F.covar_samp(y, x) / var_x).alias("slope"))
            .select(F.lit(target).alias("target"), "factor", "n", "corr", "slope"))


def trend_summary(fluct: DataFrame, period: str = "month") -> DataFrame:
    """Per instrument and period: first and last close, high, low, return, volatility, direction."""
    g = (fluct.groupBy("instrument", F.trunc("day", period).alias(period))
         .agg(F.min_by("close", "day").alias("first_close"), F.max_by("close", "day").alias("last_close"),
              F.max("high").alias("high"), F.min("low").alias("low"),
              F.when(F.count("ret") >= 2, F.stddev_samp("ret")).alias("vol")))
    direction = (F.when(F.col("last_close") > F.col("first_close"), "up")
                 .when(F.col("last_close") < F.col("first_close"), "down").otherwise("flat"))
    period_ret = F.when(F.col("first_close") != 0,
                        F.col("last_close").cast("double") / F.col("first_close").cast("double") - 1)
    return g.select("instrument", period, "first_close", "last_close", "high", "low",
                    period_ret.alias("period_ret"), "vol", direction.alias("direction"))


def _gram_partials(instruments: list[str]):
    """Per-partition sums for pairwise-complete covariance of a days x instruments matrix."""
    k = len(instruments)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf[instruments].to_numpy(dtype=float)
            m = (~np.isnan(x)).astype(float)
            v = np.nan_to_num(x)
            n += m.T @ m
            sx += v.T @ m          # [a, b]: sum of a over days where b is present too
            sxx += (v * v).T @ m
            sxy += v.T @ v
        if not seen:
            return
        a, b = np.triu_indices(k, 1)
        yield pd.DataFrame({"a": np.array(instruments, dtype=object)[a], "b": np.array(instruments, dtype=object)[b],
                            "n": n[a, b], "sa": sx[a, b], "sb": sx[b, a], "saa": sxx[a, b], "sbb": sxx[b, a],
                            "sab": sxy[a, b]})
    return run


def pairwise_return_correlation(fluct: DataFrame, instruments: list[str], min_days: int = 20) -> DataFrame:
    """Correlation of daily returns for every instrument pair a < b over their common days.

    Returns are pivoted into one row per day (a column per instrument, the
    instrument list being the bounded feeds list), each task adds up the
    pairwise-complete moment matrices of its days with NumPy, and Spark sums the
    matrices of all tasks.  No pairs of rows are ever formed.
    """
    names = sorted(set(instruments))
    wide = (fluct.filter(F.col("ret").isNotNull() & F.col("instrument").isin(names))
            .groupBy("day").pivot("instrument", names).agg(F.first("ret")))
    for c in names:
        if c not in wide.columns:
            wide = wide.withColumn(c, F.lit(None).cast("double"))
    wide = wide.select(*[F.col(c).cast("double") for c in names])
    schema = "a string, b string, n double, sa double, sb double, saa double, sbb double, sab double"
    parts = wide.mapInPandas(_gram_partials(names), schema)
    s = parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n")
    cov = (F.col("sab") - F.col("sa") * F.col("sb") / n) / (n - 1)
    va = (F.col("saa") - F.col("sa") * F.col("sa") / n) / (n - 1)
    vb = (F.col("sbb") - F.col("sb") * F.col("sb") / n) / (n - 1)
    corr = F.when((va > 0) & (vb > 0), cov / F.sqrt(va * vb))
    return (s.filter(n >= min_days)
            .select("a", "b", n.cast("bigint").alias("n"), corr.alias("corr")))


def rolling_factor_correlation(align: DataFrame, target_ret: DataFrame, sessions: int = 60,
                               min_pairs: int = 20) -> DataFrame:
    """Rolling correlation of the target's ret with each factor's aligned ret."""
    j = align.join(target_ret.select("day", "ret"), on="day", how="left")
    w = Window.partitionBy("factor").orderBy("day")
    frame = w.rowsBetween(1 - sessions, 0)
    x, y = _pairs_only(F.col("ret"), F.col("factor_ret"))
    n = F.count(x).over(frame)
    sx, sy = F.stddev_samp(x).over(frame), F.stddev_samp(y).over(frame)
    corr = F.when((n >= min_pairs) & (sx > 0) & (sy > 0), F.covar_samp(x, y).over(frame) / (sx * sy))
    out = j.select("day", "factor", F.row_number().over(w).alias("_s"), n.alias("n"), corr.alias("corr"))
    return out.filter(F.col("_s") >= sessions).drop("_s")


def rolling_beta(fluct: DataFrame, market: str = "spx", sessions: int = 60, min_pairs: int = 20) -> DataFrame:
    """Rolling beta of each instrument's ret on the market's ret over matching days.

    The market series has one row per day; adaptive execution broadcasts it when
    its measured size is under the broadcast threshold.
    """
    m = fluct.filter(F.col("instrument") == market).select("day", F.col("ret").alias("m_ret"))
    j = (fluct.filter(F.col("instrument") != market).select("instrument", "day", "ret")
         .join(m, on="day", how="left"))
    w = by_instrument()
    frame = w.rowsBetween(1 - sessions, 0)
    y, x = _pairs_only(F.col("ret"), F.col("m_ret"))
    n = F.count(x).over(frame)
    var_x = F.var_samp(x).over(frame)
    beta = F.when((n >= min_pairs) & (var_x > 0), F.covar_samp(y, x).over(frame) / var_x)
    out = j.select("instrument", "day", F.row_number().over(w).alias("_s"), n.alias("n"), beta.alias("beta"))
    return out.filter(F.col("_s") >= sessions).drop("_s")


def lead_lag_correlation(align: DataFrame, target_ret: DataFrame, max_lag: int = 5) -> DataFrame:
    """Correlation of the target's ret with factor_ret shifted by -max_lag..max_lag target sessions."""
    j = align.join(target_ret.select("day", "ret"), on="day", how="left")
    w = Window.partitionBy("factor").orderBy("day")
    lags = list(range(-max_lag, max_lag + 1))
    shifted = j.select("factor", "ret", *[
        (F.lag("factor_ret", k).over(w) if k >= 0 else F.lead("factor_ret", -k).over(w)).alias(f"_x{i}")
        for i, k in enumerate(lags)])
    pairs = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_x{i}").alias("x")) for i, k in enumerate(lags)])
    s = shifted.select("factor", "ret", F.explode(pairs).alias("s"))
    x, y = _pairs_only(F.col("s.x"), F.col("ret"))
    n = F.count(x)
    return (s.groupBy("factor", F.col("s.lag").alias("lag"))
            .agg(n.alias("n"), F.when(n >= 2, _corr(y, x)).alias("corr")))


def return_quantiles(fluct: DataFrame, probs=(0.01, 0.05, 0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of daily returns per instrument (rank error about n / accuracy)."""
    r = fluct.filter(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", list(probs), accuracy)
    g = r.groupBy("instrument").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    return g.select("instrument", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def historical_value_at_risk(fluct: DataFrame, sessions: int = 250, level: float = 0.05) -> DataFrame:
    """Trailing historical value at risk: minus the ceil(level x sessions)-th smallest return.

    Only sessions whose frame holds ``sessions`` non-null returns give a row.  The
    frame's returns are sorted per row; the frame is bounded by ``sessions``.
    """
    frame = by_instrument().rowsBetween(1 - sessions, 0)
    k = math.ceil(level * sessions)
    full = F.count("ret").over(frame) == sessions
    kth = F.element_at(F.array_sort(F.collect_list("ret").over(frame)), k)
    return (fluct.select("instrument", "day", F.when(full, -kth).alias("var_5"))
            .filter(F.col("var_5").isNotNull()))


def max_drawdown_by_year(bars: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of close within each calendar year, with its peak and trough days."""
    b = bars.filter(F.col("close") > 0).select("instrument", "day", "close", F.year("day").alias("year"))
    w = (Window.partitionBy("instrument", "year").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The running peak keeps the earliest day of the highest close so far.
    early = F.datediff(F.lit("9999-12-31").cast("date"), F.col("day"))
    peak = F.max(F.struct(F.col("close"), early.alias("e"), F.col("day").alias("d"))).over(w)
    b = b.withColumn("_peak", peak)
    dd = 1 - F.col("close").cast("double") / F.col("_peak.close").cast("double")
    best = F.max(F.struct(dd.alias("dd"), early.alias("e"), F.col("_peak.d").alias("peak_day"),
                          F.col("day").alias("trough_day")))
    g = b.groupBy("instrument", "year").agg(best.alias("_b"))
    return g.select("instrument", "year", F.col("_b.dd").alias("max_drawdown"), F.col("_b.peak_day").alias("peak_day"),
                    F.col("_b.trough_day").alias("trough_day"))


def moving_average_crossovers(bars: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Days when the fast average close crosses the slow one: 'golden' upward, 'death' downward."""
    w = by_instrument()

    def ma(n):
        f = w.rowsBetween(1 - n, 0)
        return F.when(F.count(F.lit(1)).over(f) == n, F.avg(F.col("close").cast("double")).over(f))

    m = bars.select("instrument", "day", ma(fast).alias("ma50"), ma(slow).alias("ma200"))
    d = F.col("ma50") - F.col("ma200")
    m = m.withColumn("_d", d).withColumn("_pd", F.lag("_d", 1).over(w))
    sig = (F.when((F.col("_pd") <= 0) & (F.col("_d") > 0), "golden")
           .when((F.col("_pd") >= 0) & (F.col("_d") < 0), "death"))
    return (m.withColumn("signal", sig).filter(F.col("signal").isNotNull())
            .select("instrument", "day", "signal", "ma50", "ma200"))


def daily_top_movers(fluct: DataFrame, k: int = 5) -> DataFrame:
    """The k instruments with the largest absolute return on each day (a top-k report)."""
    r = fluct.filter(F.col("ret").isNotNull())
    w = Window.partitionBy("day").orderBy(F.abs("ret").desc(), F.col("instrument"))
    return (r.select("day", F.row_number().over(w).alias("rank"), "instrument", "ret")
            .filter(F.col("rank") <= k))


def new_highs(bars: DataFrame, sessions: int = 250) -> DataFrame:
    """Sessions whose close is above every close of the previous ``sessions`` sessions."""
    frame = by_instrument().rowsBetween(-sessions, -1)
    full = F.count(F.lit(1)).over(frame) == sessions
    prior = F.when(full, F.max("close").over(frame))
    return (bars.select("instrument", "day", "close", prior.alias("prior_high"))
            .filter(F.col("close") > F.col("prior_high")))


def return_moments(fluct: DataFrame) -> DataFrame:
    """Mean, sample sd, skewness and excess kurtosis (population central moments) per instrument."""
    r = fluct.filter(F.col("ret").isNotNull())
    n = F.count(F.lit(1))
    m2 = F.var_pop("ret")
    return (r.groupBy("instrument")
            .agg(n.alias("n"), F.avg("ret").alias("mean"), F.stddev_samp("ret").alias("sd"),
                 F.when((n >= 2) & (m2 > 0), F.skewness("ret")).alias("skewness"),
                 F.when((n >= 2) & (m2 > 0), F.kurtosis("ret")).alias("kurtosis")))


def price_spike_flags(fluct: DataFrame, sessions: int = 20, threshold: float = 5.0) -> DataFrame:
    """Sessions whose return is more than ``threshold`` trailing standard deviations from zero."""
    frame = by_instrument().rowsBetween(-sessions, -1)
    sd = F.when(F.count("ret").over(frame) == sessions, F.stddev_samp("ret").over(frame))
    s = fluct.select("instrument", "day", "ret", sd.alias("sd20"))
    return (s.filter((F.col("sd20") > 0) & (F.abs("ret") > threshold * F.col("sd20")))
            .select("instrument", "day", "ret", (F.col("ret") / F.col("sd20")).alias("z")))


def _weekdays_before(d: Column) -> Column:
    """Number of weekdays from a fixed Monday up to, but excluding, ``d``."""
    n = F.datediff(d, F.lit("1970-01-05").cast("date"))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def missing_session_gaps(bars: DataFrame) -> DataFrame:
    """Runs of weekdays without a bar between consecutive bar days of each instrument."""
    nxt = F.lead("day", 1).over(by_instrument())
    b = bars.select("instrument", "day", nxt.alias("next_day")).filter(F.col("next_day").isNotNull())
    start = F.date_add(F.col("day"), 1)
    end = F.date_sub(F.col("next_day"), 1)
    count = _weekdays_before(F.col("next_day")) - _weekdays_before(start)
    first = (F.when(F.weekday(start) == 5, F.date_add(start, 2))
             .when(F.weekday(start) == 6, F.date_add(start, 1)).otherwise(start))
    last = (F.when(F.weekday(end) == 5, F.date_sub(end, 1))
            .when(F.weekday(end) == 6, F.date_sub(end, 2)).otherwise(end))
    return (b.select("instrument", first.alias("gap_start"), last.alias("gap_end"),
                     count.cast("int").alias("weekdays"))
            .filter(F.col("weekdays") > 0))


def reconcile_quotes_with_history(history: DataFrame, live: DataFrame) -> DataFrame:
    """Last live quote of each day against the history close of the same day."""
    j = history.select("instrument", "day", F.col("close").alias("history_close")).join(
        live.select("instrument", "day", F.col("close").alias("live_close")), on=["instrument", "day"])
    diff = (F.col("live_close") - F.col("history_close")).cast("decimal(18,4)")
    return j.select("instrument", "day", "history_close", "live_close", diff.alias("diff"),
                    safe_ratio(diff, F.abs(F.col("history_close"))).alias("rel_diff"))


def momentum_groups(fluct: DataFrame, sessions: int = 20, groups: int = 5) -> DataFrame:
    """What instruments return in the next session, by how much they rose over the last ``sessions``.

    On each day the instruments are ordered by their past return, ties by name, and cut into ``groups`` of nearly equal
    size; days with fewer instruments than groups are left out.  One row for each year and group.
    """
    w = by_instrument()
    before = F.lag("close", sessions).over(w)
    past = safe_ratio(F.col("close") - F.col("before"), F.abs("before"))
    rows = (fluct.select("instrument", "day", "close", before.alias("before"), F.lead("ret").over(w).alias("next"))
            .withColumn("past", past).filter("past is not null and next is not null"))
    day = Window.partitionBy("day")
    ranked = rows.select("day", "next", F.ntile(groups).over(day.orderBy("past", "instrument")).alias("quintile"),
                         F.count("*").over(day).alias("members")).filter(F.col("members") >= groups)
    return ranked.groupBy(F.year("day").alias("year"), "quintile").agg(
        F.count("*").alias("n"), F.avg("next").alias("mean_next"), F.avg((F.col("next") > 0).cast("double")).alias("up_share"))


def weighted_volatility(fluct: DataFrame, keep: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility of ``ret``: each session keeps ``keep`` of the variance before it.

    The variance starts with the first return and stays as it is where a return is missing.  Each instrument's sessions are
    folded in order; a series is as long as the calendar, whatever the number of captures.
    """
    series = fluct.groupBy("instrument").agg(F.array_sort(F.collect_list(F.struct("day", "ret"))).alias("sessions"))

    def folded(state: Column, session: Column) -> Column:
        square = session["ret"] * session["ret"]
        variance = F.when(square.isNull(), state["variance"]).otherwise(
            F.coalesce(keep * state["variance"] + (1 - keep) * square, square))
        return F.struct(variance.alias("variance"), F.concat(state["path"], F.array(F.sqrt(variance))).alias("path"))

    start = F.struct(F.lit(None).cast("double").alias("variance"), F.array().cast("array<double>").alias("path"))
    path = F.aggregate("sessions", start, folded, lambda state: state["path"])
    return (series.select("instrument", F.inline(F.arrays_zip("sessions", path.alias("vol"))))
            .select("instrument", "sessions.day", "sessions.ret", "vol").filter("vol is not null"))


def priced_in(aligned: DataFrame) -> DataFrame:
    """A dollar price in other currencies, and how much of each move came from the price and how much from the rate.

    ``aligned`` holds day, close (the dollar price), factor and factor_close: the units of a currency that one dollar
    buys, as :func:`features.align_factors` gives them.  Days without a rate are left out, and each day is compared with
    the one before among those left: 1 + ret = (1 + price_ret) * (1 + rate_ret).
    """
    price = F.col("close").cast("double") * F.col("factor_close").cast("double")
    rows = aligned.filter(F.col("factor_close").isNotNull() & F.col("close").isNotNull()).withColumn("price", price)
    before = Window.partitionBy("factor").orderBy("day")

    def change(name: str) -> Column:
        old = F.lag(F.col(name).cast("double")).over(before)
        return F.when(old != 0, F.col(name).cast("double") / old - 1)
    return rows.select("factor", "day", "close", "factor_close", "price", change("price").alias("ret"),
                       change("close").alias("price_ret"), change("factor_close").alias("rate_ret"))


def feature_drift(rows: DataFrame, features, bins: int = 10, least_share: float = 0.0001) -> DataFrame:
    """Population stability index of each instrument's features between the train and the test rows.

    The edges of the bins are quantiles of the train values, so that each bin holds an equal share of them unless values
    repeat.  Shares under ``least_share`` count as that much, which keeps an empty bin finite.  The result is 0 for equal
    distributions; above about 0.25 a model should be trained again.  Instruments without train or test rows are left out.
    """
    keys = ["instrument", "feature"]
    values = (rows.filter(F.col("split").isin("train", "test"))
              .select("instrument", (F.col("split") == "train").alias("train"),
                      F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                                         for f in features]))))
    # One list for each instrument and feature, with a number for each session: bounded by the calendar.
    ordered = values.filter("train").groupBy(*keys).agg(F.sort_array(F.collect_list("x")).alias("xs"))
    edges = ordered.select(*keys, *[F.element_at("xs", F.ceil(F.size("xs") * k / bins).cast("int")).alias(f"edge_{k}")
                                    for k in range(1, bins)])
    place = sum((F.when(F.col(f"edge_{k}") < F.col("x"), 1).otherwise(0) for k in range(1, bins)), F.lit(0))
    counts = (values.join(edges, keys).select(*keys, "train", place.alias("bin")).groupBy(*keys)
              .agg(F.count_if("train").alias("n_train"), F.count_if(~F.col("train")).alias("n_test"),
                   *[F.count_if(F.col("train") & (F.col("bin") == b)).alias(f"train_{b}") for b in range(bins)],
                   *[F.count_if(~F.col("train") & (F.col("bin") == b)).alias(f"test_{b}") for b in range(bins)]))

    def moved(b: int) -> Column:
        old, new = (F.greatest(F.col(f"{part}_{b}") / F.col(f"n_{part}"), F.lit(least_share)) for part in ("train", "test"))
        return (new - old) * F.log(new / old)
    return counts.filter("n_test > 0").select(*keys, "n_train", "n_test",
                                              sum((moved(b) for b in range(bins)), F.lit(0.0)).alias("drift"))
