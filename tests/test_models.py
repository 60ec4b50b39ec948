"""Models against NumPy: least squares, the network's gradient, and the walk-forward refits."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tickweave.operators import analysis, models
from tickweave.plans import training

FEATS = ["x1", "x2"]


def planted(spark, n=400, seed=2, curve=False):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2))
    y = (np.tanh(2 * x[:, 0]) - 0.5 * x[:, 1] ** 2 if curve else 0.3 + 1.5 * x[:, 0] - 2.0 * x[:, 1])
    y = y + rng.normal(scale=0.05, size=n)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    rows = [(days[i], float(x[i, 0]), float(x[i, 1]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "day date, x1 double, x2 double, label double"), x, y


def test_linear_fit_equals_least_squares(spark):
    df, x, y = planted(spark)
    m = models.fit_linear(df, FEATS)
    terms = dict(models.linear_terms(m, FEATS))
    a = np.column_stack([np.ones(len(y)), x])
    coef = np.linalg.lstsq(a, y, rcond=None)[0]
    for name, c in zip(["intercept", "x1", "x2"], coef):
        assert math.isclose(terms[name], c, rel_tol=1e-6, abs_tol=1e-8)


def test_network_gradient_matches_finite_differences(spark):
    df, x, y = planted(spark, n=60, curve=True)
    net = models.fit_network(df, FEATS, hidden=3, max_iter=1, seed=1)
    d = df.select(*[((F.col(f) - float(m)) / float(s)).alias(f"_z{i}")
                    for i, (f, m, s) in enumerate(zip(FEATS, net.mean, net.scale))],
                  ((F.col("label") - net.y_mean) / net.y_scale).alias("_y"))
    loss, g_w1, g_b1, g_w2, g_b2 = models._gradient_sums(d, net, 2, 3)
    z = (x - net.mean) / net.scale
    t = (y - net.y_mean) / net.y_scale

    def f(w1, b1, w2, b2):
        h = np.tanh(z @ w1.T + b1)
        return np.mean((h @ w2 + b2 - t) ** 2) / 2

    eps = 1e-6
    assert math.isclose(loss, f(net.w1, net.b1, net.w2, net.b2), rel_tol=1e-9)
    w1 = net.w1.copy()
    w1[1, 0] += eps
    num = (f(w1, net.b1, net.w2, net.b2) - f(net.w1, net.b1, net.w2, net.b2)) / eps
    assert math.isclose(g_w1[1, 0], num, rel_tol=1e-3, abs_tol=1e-6)
    w2 = net.w2.copy()
    w2[2] += eps
    num = (f(net.w1, net.b1, w2, net.b2) - f(net.w1, net.b1, net.w2, net.b2)) / eps
    assert math.isclose(g_w2[2], num, rel_tol=1e-3, abs_tol=1e-6)


def test_network_learns_the_planted_curve_better_than_a_line(spark):
    df, x, y = planted(spark, n=400, curve=True)
    net = models.fit_network(df, FEATS, hidden=8, max_iter=150, seed=3, lr=0.05)
    assert net.losses[-1] < net.losses[0] * 0.5
    lin = models.fit_linear(df, FEATS)
    def sse(p):
        return p.select(F.sum((F.col("prediction") - F.col("label")) ** 2)).first()[0]

    assert sse(net.transform(df)) < sse(lin.transform(df))


def test_walk_forward_uses_only_earlier_labels(spark):
    df, x, y = planted(spark, n=200)
    rows = (df.withColumn("label_day", F.date_add("day", 1)).withColumn("close", F.lit(100.0))
            .withColumn("label_close", F.lit(100.0) * (1 + F.col("label"))))
    out = models.walk_forward(rows, FEATS).collect()
    assert out
    days = np.array([dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(200)])
    for r in out[:40]:
        month = r["month"]
        train = [i for i in range(200) if days[i] + dt.timedelta(days=1) < month]
        a = np.column_stack([np.ones(len(train)), x[train]])
        coef = np.linalg.lstsq(a, y[train], rcond=None)[0]
        i = int((r["day"] - dt.date(2020, 1, 1)).days)
        assert r["n_train"] == len(train)
        assert math.isclose(r["prediction"], coef[0] + x[i] @ coef[1:], rel_tol=1e-6, abs_tol=1e-8)


def test_errors_stand_beside_those_of_the_unchanged_price(spark):
    rows = [("m", "a", 10.0, 12.0, 0.1), ("m", "a", 10.0, 9.0, 0.1), ("m", "b", 4.0, 4.0, 0.0), ("no_change", "a", 10.0, 12.0, 0.0)]
    df = spark.createDataFrame(rows, "model string, instrument string, close double, label_close double, prediction double")
    got = {r["instrument"]: r for r in models.errors_beside_no_change(df, "instrument").collect()}
    a = got["a"]
    assert a["n"] == 2 and a["dir_acc"] == 0.5 and got["b"]["dir_acc"] == 1.0
    assert math.isclose(a["rmse"], math.sqrt((1 + 4) / 2)) and math.isclose(a["mae"], 1.5)
    assert math.isclose(a["mape"], (1 / 12 + 2 / 9) / 2) and math.isclose(a["base_mape"], (2 / 12 + 1 / 9) / 2)
    assert math.isclose(a["base_rmse"], math.sqrt((4 + 1) / 2)) and math.isclose(a["base_mae"], 1.5)


def test_screening_finds_the_factor_that_helps(spark):
    df, x, y = planted(spark, n=300)
    base = df.select("x1", "label", (F.col("day") < "2020-07-19").alias("is_train"), (F.col("day") >= "2020-07-19").alias("is_test"),
                     F.col("x2"))
    rows = (base.withColumn("candidate", F.lit("useful")).withColumn("x", F.col("x2"))
            .unionByName(base.withColumns({"candidate": F.lit("constant"), "x": F.lit(0.5)}))
            .unionByName(base.limit(50).withColumns({"candidate": F.lit("short"), "x": F.col("x2")})))
    got = {r["candidate"]: r for r in models.screen_factors(rows, ["x1"]).collect()}
    assert set(got) == {"useful", "constant"}
    assert got["constant"]["coef"] is None and got["constant"]["rmse_with"] is None
    assert math.isclose(got["constant"]["rmse_without"], got["useful"]["rmse_without"])
    a = np.column_stack([np.ones(200), x[:200]])
    coef = np.linalg.lstsq(a, y[:200], rcond=None)[0]
    want = np.sqrt(np.mean((coef[0] + x[200:] @ coef[1:] - y[200:]) ** 2))
    assert got["useful"]["n_train"] == 200 and got["useful"]["n_test"] == 100
    assert math.isclose(got["useful"]["coef"], coef[2], rel_tol=1e-9) and math.isclose(got["useful"]["rmse_with"], want, rel_tol=1e-9)


def test_errors_of_price_forecasts_and_the_choice_by_them(spark):
    # Forecasts are close + |close| * prediction: 11 and 18 for a, 10 and 20 for b; the prices that came are 12 and 16.
    rows = [(m, split, 10.0 * k, actual, p) for split in ("valid", "test") for m, ps in (("a", (0.1, -0.1)), ("b", (0.0, 0.0)))
            for k, actual, p in zip((1, 2), (12.0, 16.0), ps)]
    df = spark.createDataFrame(rows, "model string, split string, close double, label_close double, prediction double")
    metrics = models.evaluate(df)
    got = {(r["model"], r["split"]): r for r in metrics.collect()}
    a, b = got["a", "test"], got["b", "test"]
    assert a["n"] == 2 and math.isclose(a["rmse"], math.sqrt((1 + 4) / 2)) and math.isclose(a["mae"], 1.5)
    assert math.isclose(a["mape"], (1 / 12 + 2 / 16) / 2) and math.isclose(a["r2"], 1 - 5 / 8) and a["dir_acc"] == 1.0
    assert math.isclose(b["r2"], 1 - 20 / 8) and b["dir_acc"] == 0.0
    chosen = models.select_model(metrics).collect()
    assert [(r["model"], r["valid_rmse"], r["test_mae"], r["test_dir_acc"]) for r in chosen] == [("a", a["rmse"], 1.5, 1.0)]


def test_tree_splits_where_the_label_steps(spark):
    rows = [(float(i // 5), float(i % 7), 1.0 if i < 40 else 3.0) for i in range(100)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, label double")
    m = models.fit_tree(df, FEATS, max_depth=3)
    assert models.tree_importances(m, FEATS) == [("x1", 1.0), ("x2", 0.0)]
    assert m.stages[-1].depth == 1 and m.stages[-1].numNodes == 3
    assert all(r["prediction"] == r["label"] for r in m.transform(df).collect())


def test_ranges_are_as_wide_as_nine_in_ten_errors(spark):
    day = dt.date(2024, 1, 1)
    valid = [("m", day, day, 100.0, "valid", 0.01 * i, 100.0, 0.0) for i in range(1, 20)]  # 19 errors: the 18th counts
    few = [("few", day, day, 100.0, "valid", 0.01, 100.0, 0.0)] * 8
    rest = [("m", day, day, -50.0, "test", 0.0, -42.0, 0.02), ("m", day, day, 50.0, "test", 0.0, 60.1, 0.02),
            ("m", day, None, 50.0, None, None, None, 0.0), ("few", day, day, 50.0, "test", 0.0, 50.0, 0.0)]
    df = spark.createDataFrame(valid + few + rest, "model string, day date, label_day date, close double, split string, "
                               "label double, label_close double, prediction double")
    got = {(r["model"], r["close"], r["actual"]): r for r in models.forecast_ranges(df).collect()}
    assert len(got) == 4
    below, above, ahead, alone = (got[k] for k in (("m", -50.0, -42.0), ("m", 50.0, 60.1), ("m", 50.0, None), ("few", 50.0, 50.0)))
    assert math.isclose(below["forecast"], -49) and math.isclose(below["low"], -58) and math.isclose(below["high"], -40)
    assert below["inside"] and not above["inside"]
    assert ahead["inside"] is None and math.isclose(ahead["high"], 59)
    assert (alone["forecast"], alone["low"], alone["high"], alone["inside"]) == (50.0, None, None, None)


def test_drift_equals_a_plain_count(spark):
    rng = np.random.default_rng(5)
    parts = {("a", "train"): rng.normal(size=203), ("a", "test"): rng.normal(1, 2, size=57), ("a", "valid"): np.full(9, 50.0),
             ("b", "train"): np.repeat([0.0, 1.0], 30), ("b", "test"): np.ones(3), ("only train", "train"): np.ones(4),
             ("only test", "test"): np.ones(4)}
    rows = [(i, split, float(x)) for (i, split), xs in parts.items() for x in xs]
    df = spark.createDataFrame(rows, "instrument string, split string, x double")
    got = {r["instrument"]: r for r in analysis.feature_drift(df, ["x"]).collect()}
    assert set(got) == {"a", "b"}
    for name, r in got.items():
        train, test = sorted(parts[name, "train"]), parts[name, "test"]
        edges = [train[-(-k * len(train) // 10) - 1] for k in range(1, 10)]
        shares = [[max(sum(sum(e < x for e in edges) == b for x in xs) / len(xs), 0.0001) for b in range(10)]
                  for xs in (train, test)]
        assert (r["feature"], r["n_train"], r["n_test"]) == ("x", len(train), len(test))
        assert math.isclose(r["drift"], sum((m - t) * math.log(m / t) for t, m in zip(*shares)), rel_tol=1e-9)


def test_a_forecast_builds_the_sessions_once(spark, monkeypatch):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [(name, day, *[Decimal(100 + i % 7 + k) for k in (0, 2, -2, 1)], 10)
            for k, name in enumerate(("gold", "oil", "dxy", "spx")) for i, day in enumerate(days)]
    bars = spark.createDataFrame(rows, "instrument string, day date, open decimal(18,4), high decimal(18,4), "
                                       "low decimal(18,4), close decimal(18,4), volume long")
    built = []
    monkeypatch.setattr(training, "panel", lambda *_: built.append(1) or training.panel_from_bars(bars))
    found = training.batch_forecast_next_session(spark, "unused").collect()
    assert [(r["instrument"], r["day"]) for r in found] == [("gold", days[-1])]
    assert len(built) == 1
