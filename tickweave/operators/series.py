"""Time series of quotes and bars: deduplication, roll-ups and merging.

Deduplication uses ``groupBy(keys).agg(max(struct(...)))``: the struct orders by
arrival first, so the maximum is the latest capture, and the aggregate combines
map-side before the shuffle.  A replayed key held by a third of all rows is
therefore reduced inside each task instead of being sent to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAR_VALUES = ("close", "open", "high", "low", "volume", "pct")


def keep_latest(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the greatest ``order`` tuple, ties broken by ``values`` (nulls lowest).

    The maximum of a struct is a partial aggregate, so each task reduces its rows
    before the shuffle and a key holding a third of all rows never reaches one
    reducer whole.  To let the smallest value of a column win, order by its negation.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_best")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in order + values])


def latest_bar_per_day(valid_bars: DataFrame) -> DataFrame:
    """Latest capture of each (instrument, day); replays vanish and revisions apply."""
    b = keep_latest(valid_bars, ["instrument", "day"], ["seen_at", "seq"], list(BAR_VALUES))
    return b.select("instrument", "day", "open", "high", "low", "close", "volume", "pct", "seen_at", "seq")


def latest_quote_per_tick(valid_quotes: DataFrame) -> DataFrame:
    """Latest arrival of each (instrument, ts)."""
    q = keep_latest(valid_quotes, ["instrument", "ts"], ["seen_at", "seq"], ["price", "change", "pct"])
    return q.select("instrument", "ts", "price", "change", "pct", "seen_at", "seq")


def latest_captures(valid: DataFrame) -> DataFrame:
    """The latest capture of every bar and every quote among valid messages typed together, in shared columns.

    Both kinds are reduced by one partial aggregation keyed by instrument, kind
    and bar day or quote time.  The kind is read back from the aggregate rather
    than filtered on the grouping key, so both results share one scan and one
    shuffle instead of each reading the messages again.
    """
    is_quote = F.col("kind") == "quote"
    key = F.when(is_quote, F.col("ts")).otherwise(F.col("day").cast("timestamp"))
    packed = [F.when(is_quote, F.col("price")).otherwise(F.col("close")).alias("v1"),
              F.when(is_quote, F.col("change")).otherwise(F.col("open")).alias("v2"),
              F.when(is_quote, F.col("q_pct")).otherwise(F.col("high")).alias("v3"),
              F.col("low").alias("v4"), F.col("volume").alias("v5"), F.col("pct").alias("v6")]
    v = valid.select("instrument", "kind", key.alias("k"), "seen_at", "seq", *packed, F.col("kind").alias("_kind"))
    return keep_latest(v, ["instrument", "kind", "k"], ["seen_at", "seq"],
                       ["v1", "v2", "v3", "v4", "v5", "v6", "_kind"])


def bars_and_quotes(best: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The bars and the quotes of ``latest_captures``, each with its own columns."""
    bars = best.filter(F.col("_kind") == "history").select(
        "instrument", F.col("k").cast("date").alias("day"), F.col("v2").alias("open"), F.col("v3").alias("high"),
        F.col("v4").alias("low"), F.col("v1").alias("close"), F.col("v5").alias("volume"), F.col("v6").alias("pct"),
        "seen_at", "seq")
    quotes = best.filter(F.col("_kind") == "quote").select(
        "instrument", F.col("k").alias("ts"), F.col("v1").alias("price"), F.col("v2").alias("change"),
        F.col("v3").alias("pct"), "seen_at", "seq")
    return bars, quotes


def latest_bars_and_quotes(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest capture of every bar and every quote among valid messages typed together."""
    return bars_and_quotes(latest_captures(valid))


def quote_gaps(quotes: DataFrame) -> DataFrame:
    """Runs of trading hours without a quote, for each instrument and UTC day on which it has quotes.

    The trading hours of a day reach from the first to the last hour in which any instrument is quoted.  Quotes are
    first reduced to one row per instrument and hour; only those rows are ordered.  ``last_ts`` and ``next_ts`` are the
    quotes around a gap, on whatever day.
    """
    hour = F.make_interval(hours=F.lit(1))
    held = (quotes.groupBy("instrument", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last")).withColumn("day", F.to_date("hour")))
    w = Window.partitionBy("instrument").orderBy("hour")
    held = held.select("*", *[f(c).over(w).alias(f"{name}_{c}") for f, name, c in (
        (F.lag, "prior", "hour"), (F.lag, "prior", "last"), (F.lead, "later", "hour"), (F.lead, "later", "first"))])
    opening = held.groupBy("day").agg(F.min("hour").alias("opens"), F.max("hour").alias("closes"))
    h = held.join(opening, "day")
    same_day = F.to_date("prior_hour") == F.col("day")
    before = F.struct(F.when(same_day, F.col("prior_hour") + hour).otherwise(F.col("opens")).alias("gap_start"),
                      F.col("hour").alias("gap_end"), F.col("prior_last").alias("last_ts"), F.col("first").alias("next_ts"))
    ends_day = F.coalesce(F.to_date("later_hour") != F.col("day"), F.lit(True))
    after = F.struct((F.col("hour") + hour).alias("gap_start"),
                     F.when(ends_day, F.col("closes") + hour).otherwise(F.col("hour")).alias("gap_end"),
                     F.col("last").alias("last_ts"), F.col("later_first").alias("next_ts"))
    hours = ((F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / 3600).cast("int")
    return (h.select("instrument", F.inline(F.array(before, after))).filter(F.col("gap_start") < F.col("gap_end"))
            .select("instrument", "gap_start", "gap_end", hours.alias("hours"), "last_ts", "next_ts"))


def roll_quotes(quotes: DataFrame, bucket: Column, name: str) -> DataFrame:
    """Open, high, low, close, count, first and last time of quotes per instrument and bucket."""
    return (quotes.groupBy("instrument", bucket.alias(name))
            .agg(F.min_by("price", "ts").alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", "ts").alias("close"),
                 F.count(F.lit(1)).alias("quotes"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"), F.max("seen_at").alias("seen_at")))


def quotes_to_daily_bars(quotes: DataFrame) -> DataFrame:
    """Daily (UTC) bars from quotes; volume and pct are null."""
    b = roll_quotes(quotes, F.to_date("ts"), "day")
    return b.select("instrument", "day", "open", "high", "low", "close",
                    F.lit(None).cast("bigint").alias("volume"), F.lit(None).cast("decimal(18,4)").alias("pct"),
                    "quotes", "first_ts", "last_ts", "seen_at")


def hourly_bars(quotes: DataFrame) -> DataFrame:
    """Hourly tumbling-window bars per instrument."""
    b = roll_quotes(quotes, F.window("ts", "1 hour").start, "window_start")
    return b.select("instrument", "window_start", "open", "high", "low", "close", "quotes")


def merge_bars(history: DataFrame, live: DataFrame) -> DataFrame:
    """One daily series per instrument from history bars and quote-derived bars.

    A day present in one source comes from it.  When both hold the day the
    history bar wins, unless it was captured during that same UTC day and the
    live bar's last quote is later than the capture.
    """
    h = history.select("instrument", "day", *[F.col(c).alias("h_" + c) for c in
                                              ("open", "high", "low", "close", "volume", "seen_at")])
    lv = live.select("instrument", "day", F.lit(True).alias("l_present"),
                     *[F.col(c).alias("l_" + c) for c in ("open", "high", "low", "close", "last_ts")])
    j = h.join(lv, on=["instrument", "day"], how="full")
    newer_live = ((F.to_date("h_seen_at") == F.col("day")) & (F.col("l_last_ts") > F.col("h_seen_at")))
    use_live = F.col("h_seen_at").isNull() | (F.col("l_present").isNotNull() & F.coalesce(newer_live, F.lit(False)))
    j = j.withColumn("_live", use_live)

    def pick(c):
        return F.when(F.col("_live"), F.col("l_" + c)).otherwise(F.col("h_" + c)).alias(c)

    return j.select("instrument", "day", pick("open"), pick("high"), pick("low"), pick("close"),
                    F.when(F.col("_live"), F.lit(None).cast("bigint")).otherwise(F.col("h_volume")).alias("volume"),
                    F.when(F.col("_live"), F.lit("live")).otherwise(F.lit("history")).alias("source"))


def merge_latest(store: DataFrame, batch: DataFrame, keys: list[str], order: list[str],
                 values: list[str]) -> DataFrame:
    """Rows of ``store`` and ``batch`` together, one per key, the greatest ``order`` winning."""
    cols = keys + order + values
    return keep_latest(store.select(*cols).unionByName(batch.select(*cols)), keys, order, values)


def weekly_bars(bars: DataFrame) -> DataFrame:
    """ISO-week bars (week starts Monday) per instrument."""
    return (bars.groupBy("instrument", F.date_trunc("week", "day").cast("date").alias("week_start"))
            .agg(F.min_by("open", "day").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "day").alias("close"),
                 F.sum("volume").cast("bigint").alias("volume"), F.count(F.lit(1)).cast("int").alias("sessions")))


def revision_audit(valid_bars: DataFrame) -> DataFrame:
    """Instrument days whose captures disagree on the close, with the first and last close.

    Copies of one stored row (same topic, partition and offset) count once.
    """
    once = (valid_bars.groupBy("topic", "partition", "offset")
            .agg(F.first("instrument").alias("instrument"), F.first("day").alias("day"),
                 F.first("close").alias("close"), F.first("seen_at").alias("seen_at")))
    arrival = F.struct("seen_at", "offset")
    g = (once.groupBy("instrument", "day")
         .agg(F.count(F.lit(1)).alias("captures"), F.count_distinct("close").alias("closes"),
              F.min_by("close", arrival).alias("first_close"), F.max_by("close", arrival).alias("last_close")))
    return g.filter(F.col("closes") > 1)


def _micros_bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def prior_max_by_arrival(rows: DataFrame, value: str = "ts", order=("seen_at", "seq"),
                         bucket_seconds: int = 60, carry: Column | None = None) -> DataFrame:
    """For each distinct arrival ``order`` key: ``prior_max``, the greatest ``value`` over strictly earlier arrivals.

    The order is global, so it is computed in two levels instead of one
    unpartitioned window over all rows: arrivals are cut into time buckets of
    ``bucket_seconds``, a window inside each bucket gives the running maximum,
    and a table with one row per bucket carries the maximum of all earlier
    buckets.  ``carry`` is a maximum from before all rows (e.g. earlier
    micro-batches).
    """
    order = list(order)
    a = rows.groupBy(*order).agg(F.max(value).alias("_m")).withColumn("_b", _micros_bucket(F.col(order[0]),
                                                                                        bucket_seconds))
    within = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    a = a.withColumn("_inner", F.max("_m").over(within))
    per_bucket = a.groupBy("_b").agg(F.max("_m").alias("_bmax"))
    # One row per time bucket: bounded by the time span, not by the data volume.
    carry_w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("_b", F.max("_bmax").over(carry_w).alias("_carry"))
    a = a.join(per_bucket, on="_b", how="left")
    prior = F.greatest("_inner", "_carry") if carry is None else F.greatest("_inner", "_carry", carry)
    return a.select(*order, prior.alias("prior_max"))


def keep_first(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the smallest ``order`` tuple (ties by the smallest ``values``)."""
    packed = F.min(F.struct(*[F.col(c) for c in order + values])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_first")[c].alias(c) for c in order + values])


def first_arrival_dedup(quotes: DataFrame, delay_seconds: int = 3600, carry: Column | None = None) -> DataFrame:
    """First arrival of each (instrument, ts), flagged ``kept`` unless it came too late.

    Arrival order is (seen_at, seq).  A first arrival is late when its ts is more
    than ``delay_seconds`` behind the greatest ts among all strictly earlier
    arrivals; later repeats of a key are never kept.  Returns every first arrival
    with ``prior_max`` and ``kept``.
    """
    first = keep_first(quotes, ["instrument", "ts"], ["seen_at", "seq"], ["price", "change", "pct"])
    prior = prior_max_by_arrival(quotes, carry=carry)
    d = first.join(prior, on=["seen_at", "seq"], how="left")
    late = F.col("ts") < F.col("prior_max") - F.make_interval(secs=F.lit(delay_seconds))
    return d.withColumn("kept", ~F.coalesce(late, F.lit(False)))


def activity_sessions(quotes: DataFrame, gap_seconds: int = 600, bucket_seconds: int = 3600) -> DataFrame:
    """Per instrument, runs of quotes whose consecutive times differ by at most ``gap_seconds``.

    Quotes are ordered only inside (instrument, hour) buckets, so a busy
    instrument is spread over many tasks; a table with one row per bucket links
    each bucket to the previous one and carries the session that is still open.
    Returns session start and end, number of quotes, first and last price.
    """
    gap = F.make_interval(secs=F.lit(gap_seconds))
    q = quotes.select("instrument", "ts", "price", _micros_bucket(F.col("ts"), bucket_seconds).alias("_b"))
    w_in = Window.partitionBy("instrument", "_b").orderBy("ts")
    q = q.withColumn("_prev", F.lag("ts", 1).over(w_in))
    inner_start = F.col("_prev").isNotNull() & (F.col("ts") > F.col("_prev") + gap)
    q = q.withColumn("_start", inner_start)
    b = q.groupBy("instrument", "_b").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"),
                                          F.max(F.when(F.col("_start"), F.col("ts"))).alias("_last_inner"))
    w_b = Window.partitionBy("instrument").orderBy("_b")
    b = b.withColumn("_prev_hi", F.lag("_hi", 1).over(w_b))
    b = b.withColumn("_first_start", F.col("_prev_hi").isNull() | (F.col("_lo") > F.col("_prev_hi") + gap))
    b = b.withColumn("_bstart", F.coalesce(F.col("_last_inner"), F.when(F.col("_first_start"), F.col("_lo"))))
    b = b.withColumn("_carry", F.last("_bstart", ignorenulls=True).over(
        w_b.rowsBetween(Window.unboundedPreceding, -1)))
    b = b.select(F.col("instrument").alias("_bi"), F.col("_b").alias("_bb"), "_first_start", "_carry")
    same_bucket = F.col("instrument").eqNullSafe(F.col("_bi")) & (F.col("_b") == F.col("_bb"))
    q = q.join(b, same_bucket).drop("_bi", "_bb")
    is_start = F.col("_start") | (F.col("_prev").isNull() & F.col("_first_start"))
    q = q.withColumn("_is_start", is_start)
    running = F.last(F.when(F.col("_is_start"), F.col("ts")), ignorenulls=True).over(
        w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    q = q.withColumn("session_start", F.coalesce(running, F.col("_carry")))
    return (q.groupBy("instrument", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("quotes"),
                 F.min_by("price", "ts").alias("first_price"), F.max_by("price", "ts").alias("last_price")))


def difference(old: DataFrame, new: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Rows that two stores with one row for each key don't share.

    ``change`` is added, removed or changed; ``fields`` names the differing ``values`` of changed rows.  The stores' values
    stand in ``old`` and ``new``, null where the row is absent.  Null equals null.
    """
    a, b = (df.select(*[F.struct(k).alias(f"_{k}") for k in keys], F.struct(*keys, *values).alias(name))
            for df, name in ((old, "old"), (new, "new")))
    j = a.join(b, [f"_{k}" for k in keys], "full")
    fields = F.filter(F.array(*[F.when(~F.col("old")[v].eqNullSafe(F.col("new")[v]), F.lit(v)) for v in values]),
                      lambda x: x.isNotNull())
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(fields) > 0, "changed"))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*[F.coalesce(F.col("old")[k], F.col("new")[k]).alias(k) for k in keys], "change",
                    F.when(F.col("change") == "changed", fields).alias("fields"), "old", "new"))


def numbered(df: DataFrame, time: str, order: list[str], bucket_seconds: int = 60) -> DataFrame:
    """Add ``position``, from 1 without gaps in the order of ``time`` and then ``order``.

    Rows are put in order within buckets of time only; a table with one row for each bucket tells how many rows stand
    before it.
    """
    rows = df.withColumn("_b", _micros_bucket(F.col(time), bucket_seconds))
    before = F.sum("count").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    sizes = rows.groupBy("_b").count().select("_b", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_b").orderBy(time, *order))
    return rows.withColumn("_n", within).join(sizes, "_b").withColumn("position", F.col("_before") + F.col("_n")).drop(
        "_b", "_n", "_before")
