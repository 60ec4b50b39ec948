"""Features of daily bars: fluctuations, rolling statistics, calendar factors, scaling
and the as-of alignment of related instruments.

Every window is partitioned by instrument (or by factor) and ordered by day, so
lags and frames count trading sessions.  The series are bars, one row per
instrument and day, so a window partition never grows with the raw captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PRICE = "decimal(18,4)"
LAGS = (1, 2, 3, 5)
WINDOWS = (5, 20)
TARGET = "gold"
FACTORS = ("oil", "dxy", "spx")


def by_instrument() -> Window:
    return Window.partitionBy("instrument").orderBy("day")


def safe_ratio(num, den):
    """``num / den`` as double, null when either is null or ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def fluctuation_features(bars: DataFrame, lags=LAGS) -> DataFrame:
    """Add ``prev_close``, ``change``, ``ret``, ``log_ret``, ``range`` and ``ret_lag_k``.

    ``ret = change / abs(prev)``, null when prev is null or 0; ``log_ret`` is null
    unless both closes are positive.  Other bar columns are kept.
    """
    w = by_instrument()
    prev = F.lag("close", 1).over(w)
    out = bars.withColumn("prev_close", prev)
    change = (F.col("close") - F.col("prev_close")).cast(PRICE)
    out = out.withColumn("change", change)
    out = out.withColumn("ret", safe_ratio(F.col("change"), F.abs(F.col("prev_close"))))
    log_ret = F.when((F.col("close") > 0) & (F.col("prev_close") > 0),
                     F.ln(F.col("close").cast("double") / F.col("prev_close").cast("double")))
    out = out.withColumn("log_ret", log_ret).withColumn("range", (F.col("high") - F.col("low")).cast(PRICE))
    return out.select("*", *[F.lag("ret", k).over(w).alias(f"ret_lag_{k}") for k in lags])


def rolling_features(fluct: DataFrame, windows=WINDOWS) -> DataFrame:
    """Add ``ma_n``, ``min_n``, ``max_n`` of close and ``vol_n`` (sample sd of ret) for each n.

    Each is null until n sessions exist; ``vol_n`` is null when a ret in the frame is null.
    """
    cols = []
    for n in windows:
        w = by_instrument().rowsBetween(1 - n, 0)
        full = F.count(F.lit(1)).over(w) == n
        cols += [F.when(full, F.avg(F.col("close").cast("double")).over(w)).alias(f"ma_{n}"),
                 F.when(full, F.min("close").over(w)).alias(f"min_{n}"),
                 F.when(full, F.max("close").over(w)).alias(f"max_{n}"),
                 F.when(F.count("ret").over(w) == n, F.stddev_samp("ret").over(w)).alias(f"vol_{n}")]
    return fluct.select("*", *cols)


def calendar_columns() -> list[Column]:
    """Year, quarter, month, ISO week, weekday (Monday = 0) and days since the previous session."""
    prev_day = F.lag("day", 1).over(by_instrument())
    return [F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
            F.weekofyear("day").alias("iso_week"), F.weekday("day").alias("weekday"),
            F.datediff("day", prev_day).alias("gap_days")]


def calendar_features(bars: DataFrame) -> DataFrame:
    return bars.select("instrument", "day", *calendar_columns())


def scaling_stats(df: DataFrame, cols, fit_before) -> DataFrame:
    """Per-instrument fit-row count, mean and sample standard deviation of ``cols`` before ``fit_before``."""
    fit = df.filter(F.col("day") < F.lit(fit_before).cast("date"))
    aggs = [F.count(F.lit(1)).alias("fit_rows")]
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}_mean"),
                 F.stddev_samp(F.col(c).cast("double")).alias(f"{c}_sd")]
    return fit.groupBy("instrument").agg(*aggs)


def apply_scaling(df: DataFrame, stats: DataFrame, cols) -> DataFrame:
    """Add ``z_<c>`` from stored statistics: (c - mean) / sd, 0 when sd is 0 or unknown.

    ``z_<c>`` is null when c is null or the instrument has no fit rows.  The
    statistics hold one row per instrument; adaptive execution broadcasts them
    once their measured size is known.
    """
    j = df.join(stats, on="instrument", how="left")
    out = []
    for c in cols:
        v, m, s = F.col(c).cast("double"), F.col(f"{c}_mean"), F.col(f"{c}_sd")
        z = (F.when(v.isNull() | F.col("fit_rows").isNull(), F.lit(None).cast("double"))
             .when(s.isNull() | (s == 0), F.lit(0.0))
             .otherwise((v - m) / s))
        out.append(z.alias(f"z_{c}"))
    return j.select(*df.columns, *out)


def scale_features(df: DataFrame, cols=("ret", "range"), fit_before="2023-01-01",
                   stats_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Z-score ``cols`` per instrument with statistics from days before ``fit_before`` only.

    Returns ``(scaled, stats)``.  When ``stats_path`` is given the statistics are
    written there as parquet and read back, so scoring reuses the stored values.
    """
    stats = scaling_stats(df, cols, fit_before)
    if stats_path:
        stats.write.mode("overwrite").parquet(stats_path)
        stats = df.sparkSession.read.parquet(stats_path)
    return apply_scaling(df, stats, cols), stats


def range_stats(df: DataFrame, cols, fit_before) -> DataFrame:
    """The smallest and greatest value of ``cols`` per instrument on days before ``fit_before``."""
    fit = df.filter(F.col("day") < F.lit(fit_before).cast("date"))
    return fit.groupBy("instrument").agg(*[f(F.col(c).cast("double")).alias(f"{c}_{name}")
                                           for c in cols for f, name in ((F.min, "min"), (F.max, "max"))])


def scale_to_range(df: DataFrame, stats: DataFrame, cols) -> DataFrame:
    """Add ``scaled_<c>``: 0 at the stored minimum, 1 at the maximum, beyond them for values outside.

    It is 0 if both are equal, and null for a null value or without statistics.
    """
    out = []
    for c in cols:
        v, low, high = F.col(c).cast("double"), F.col(f"{c}_min"), F.col(f"{c}_max")
        out.append(F.when(v.isNotNull() & (low == high), 0.0).otherwise((v - low) / F.nullif(high - low, F.lit(0.0)))
                   .alias(f"scaled_{c}"))
    return df.join(stats, "instrument", "left").select(*df.columns, *out)


def factor_returns(bars: DataFrame, factors=FACTORS, tolerance: int = 5) -> DataFrame:
    """Add ``<factor>_ret`` to the bars of every instrument, with the meaning it has in :func:`align_factors`.

    A factor's close holds until its next session, for ``tolerance`` days at most.  Spelling those days out makes the
    as-of join an ordinary one on the day, with one row per calendar day on the factors' side.
    """
    factors = list(factors)
    until = F.least(F.date_add("day", tolerance), F.date_sub(F.lead("day", 1).over(by_instrument()), 1))
    holds = (bars.filter(F.col("instrument").isin(factors)).select("instrument", "close", "day", until.alias("until"))
             .select("instrument", "close", F.explode(F.sequence("day", "until")).alias("day")))
    closes = holds.groupBy("day").pivot("instrument", factors).agg(F.first("close"))
    j = bars.join(closes.select("day", *[F.col(f).alias(f"_{f}") for f in factors]), "day", "left")
    out = []
    for f in factors:
        prev = F.lag(f"_{f}", 1).over(by_instrument())
        out.append(F.when(prev != 0, F.col(f"_{f}").cast("double") / prev.cast("double") - 1).alias(f"{f}_ret"))
    return j.select(*bars.columns, *out)


def align_factors(bars: DataFrame, target: str = TARGET, factors=FACTORS, tolerance: int = 5) -> DataFrame:
    """Backward as-of join of factor closes onto the target's days.

    One row per target day and factor: ``close`` (the target's), ``factor_close``
    (the factor's close on its latest day d with day - tolerance <= d <= day) and
    ``factor_ret`` from consecutive aligned closes, so a factor holiday gives 0.

    Target days and factor bars are unioned per factor and a forward fill
    (``last(..., ignorenulls)``) over each factor's day order finds the latest
    factor bar; no pairs of rows are formed.
    """
    factors = list(factors)
    fac_list = F.array(*[F.lit(f) for f in factors])
    t = (bars.filter(F.col("instrument") == target)
         .select(F.explode(fac_list).alias("factor"), "day", "close",
                 F.lit(None).cast("struct<d:date,c:decimal(18,4)>").alias("obs"), F.lit(1).alias("is_target")))
    fb = (bars.filter(F.col("instrument").isin(factors))
          .select(F.col("instrument").alias("factor"), "day", F.lit(None).cast(PRICE).alias("close"),
                  F.struct(F.col("day").alias("d"), F.col("close").cast(PRICE).alias("c")).alias("obs"),
                  F.lit(0).alias("is_target")))
    w = (Window.partitionBy("factor").orderBy("day", "is_target")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = t.unionByName(fb).withColumn("latest", F.last("obs", ignorenulls=True).over(w))
    fresh = F.col("latest.d") >= F.date_sub(F.col("day"), tolerance)
    a = (u.filter(F.col("is_target") == 1)
         .select("day", "factor", "close", F.when(fresh, F.col("latest.c")).alias("factor_close")))
    prev = F.lag("factor_close", 1).over(Window.partitionBy("factor").orderBy("day"))
    ret = F.when(prev != 0, F.col("factor_close").cast("double") / prev.cast("double") - 1)
    return a.select("day", "factor", "close", "factor_close", ret.alias("factor_ret"))


def factor_panel(align: DataFrame, factors=FACTORS) -> DataFrame:
    """One row per target day with ``<factor>_close`` and ``<factor>_ret`` columns."""
    factors = list(factors)
    return (align.groupBy("day").pivot("factor", factors)
            .agg(F.first("factor_close").alias("close"), F.first("factor_ret").alias("ret")))
