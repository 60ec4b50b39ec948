"""Analysis operators against brute-force computations on small series built here."""

import datetime as dt
import math
import random

import numpy as np

from tickweave.operators import analysis, features

D0 = dt.date(2020, 1, 1)


def series_rows(instruments, days, seed=1, hole=0.1):
    rng = random.Random(seed)
    rows = []
    for inst in instruments:
        price = 100.0
        for i in range(days):
            if rng.random() < hole:
                continue
            price = max(1.0, price * (1 + rng.gauss(0, 0.02)))
            rows.append((inst, D0 + dt.timedelta(days=i), round(price, 4)))
    return rows


def bars_df(spark, rows):
    df = spark.createDataFrame(rows, "instrument string, day date, close double")
    return df.selectExpr("instrument", "day", "cast(close as decimal(18,4)) as close",
                         "cast(close * 1.01 as decimal(18,4)) as high", "cast(close * 0.99 as decimal(18,4)) as low",
                         "cast(null as bigint) as volume")


def rets(rows):
    out = {}
    by = {}
    for inst, day, c in sorted(rows):
        by.setdefault(inst, []).append((day, c))
    for inst, s in by.items():
        for (d0, c0), (d1, c1) in zip(s, s[1:]):
            out[(inst, d1)] = (c1 - c0) / abs(c0)
    return out


def test_pairwise_correlation_matches_numpy(spark):
    names = ["a", "b", "c", "d"]
    rows = series_rows(names, 120, hole=0.2)
    fl = features.fluctuation_features(bars_df(spark, rows))
    got = {(r["a"], r["b"]): (r["n"], r["corr"]) for r in analysis.pairwise_return_correlation(fl, names).collect()}
    r = rets(rows)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            days = sorted({d for (x, d) in r if x == a} & {d for (x, d) in r if x == b})
            xa = np.array([r[(a, d)] for d in days])
            xb = np.array([r[(b, d)] for d in days])
            n, corr = got[(a, b)]
            assert n == len(days)
            assert math.isclose(corr, np.corrcoef(xa, xb)[0, 1], rel_tol=1e-9, abs_tol=1e-12)


def test_value_at_risk_is_the_kth_smallest(spark):
    rows = series_rows(["a"], 330, hole=0.0)
    fl = features.fluctuation_features(bars_df(spark, rows))
    got = {r["day"]: r["var_5"] for r in analysis.historical_value_at_risk(fl, 250, 0.05).collect()}
    r = rets(rows)
    days = sorted(d for (_, d) in r)
    want = {}
    for i in range(249, len(days)):
        window = sorted(r[("a", d)] for d in days[i - 249:i + 1])
        want[days[i]] = -window[12]
    assert got.keys() == want.keys()
    for d in want:
        assert math.isclose(got[d], want[d], rel_tol=1e-12)


def test_drawdown_by_year(spark):
    rows = series_rows(["a", "b"], 800, seed=4)
    got = {(r["instrument"], r["year"]): (r["max_drawdown"], r["peak_day"], r["trough_day"])
           for r in analysis.max_drawdown_by_year(bars_df(spark, rows)).collect()}
    want = {}
    for inst in ("a", "b"):
        for year in {d.year for (i, d, _) in rows if i == inst}:
            s = sorted((d, c) for (i, d, c) in rows if i == inst and d.year == year)
            best = (0.0, s[0][0], s[0][0])
            peak = s[0]
            for d, c in s:
                if c > peak[1]:
                    peak = (d, c)
                ddv = 1 - c / peak[1]
                if ddv > best[0] + 1e-15:
                    best = (ddv, peak[0], d)
            want[(inst, year)] = best
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k][0], want[k][0], abs_tol=1e-12)
        assert got[k][1:] == want[k][1:]


def test_align_factors_is_a_backward_asof_join(spark):
    rows = series_rows(["gold", "oil"], 60, seed=9, hole=0.3)
    got = {r["day"]: r["factor_close"] for r in features.align_factors(bars_df(spark, rows), "gold", ["oil"], 5)
           .collect()}
    oil = sorted((d, c) for (i, d, c) in rows if i == "oil")
    for d in sorted(d for (i, d, _) in rows if i == "gold"):
        cands = [c for (od, c) in oil if d - dt.timedelta(days=5) <= od <= d]
        want = cands[-1] if cands else None
        assert (got[d] is None and want is None) or math.isclose(float(got[d]), want, rel_tol=1e-9)


def test_missing_session_gaps_counts_weekdays(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 5), dt.date(2024, 1, 8),
            dt.date(2024, 1, 22)]
    df = spark.createDataFrame([("a", d) for d in days], "instrument string, day date")
    got = sorted((r["gap_start"], r["gap_end"], r["weekdays"]) for r in analysis.missing_session_gaps(df).collect())
    assert got == [(dt.date(2024, 1, 3), dt.date(2024, 1, 4), 2), (dt.date(2024, 1, 9), dt.date(2024, 1, 19), 9)]


def test_scaling_uses_fit_rows_only(spark):
    rows = [("a", dt.date(2022, 1, 1), 1.0), ("a", dt.date(2022, 6, 1), 3.0), ("a", dt.date(2023, 3, 1), 5.0),
            ("b", dt.date(2022, 5, 1), 2.0), ("b", dt.date(2023, 5, 1), 7.0), ("c", dt.date(2023, 2, 1), 1.0),
            ("a", dt.date(2023, 4, 1), None)]
    df = spark.createDataFrame(rows, "instrument string, day date, ret double")
    scaled, _ = features.scale_features(df, ("ret",), "2023-01-01")
    got = {(r["instrument"], r["day"]): r["z_ret"] for r in scaled.collect()}
    sd = np.std([1.0, 3.0], ddof=1)
    assert math.isclose(got[("a", dt.date(2023, 3, 1))], (5.0 - 2.0) / sd)
    assert got[("a", dt.date(2023, 4, 1))] is None
    assert got[("b", dt.date(2023, 5, 1))] == 0.0      # one fit row: no deviation
    assert got[("c", dt.date(2023, 2, 1))] is None     # no fit rows
    changed = df.union(spark.createDataFrame([("a", dt.date(2024, 1, 1), 99.0)], df.schema))
    _, stats2 = features.scale_features(changed, ("ret",), "2023-01-01")
    _, stats1 = features.scale_features(df, ("ret",), "2023-01-01")
    assert sorted(map(tuple, stats1.collect())) == sorted(map(tuple, stats2.collect()))


def test_distinct_ticks_are_exact_for_small_counts(spark, sf01):
    from pyspark.sql import functions as F
    from tickweave.plans import analytics
    got = {(r["topic"], r["day"]): (r["ticks"], r["messages"]) for r in analytics.distinct_ticks_approx(spark, sf01)
           .collect()}
    m = spark.read.parquet(f"{sf01}/messages.parquet")
    exact = {(r["topic"], r["day"]): (r["t"], r["n"]) for r in m.groupBy("topic", F.to_date("timestamp").alias("day"))
             .agg(F.count_distinct("key").alias("t"), F.count("*").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, (t, n) in exact.items():
        assert got[k][1] == n
        if t < 100:
            assert got[k][0] == t
        elif t > 1000:
            assert abs(got[k][0] - t) <= 0.05 * t
