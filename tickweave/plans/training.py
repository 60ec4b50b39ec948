"""Model jobs: the feature panel of the target, training sets, fits, evaluation,
selection, backtests and batch forecasts.

The panel has one row per target session, so it is small whatever the size of
the captures; it is checkpointed once and read by every fit.

The running topics hold few bars of the factors before 2023, so the panel adds the
messages of full history crawls, which reach back to each feed's start date.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import session
from tickweave.operators import analysis, features, models
from tickweave.plans import analytics

TARGET = "gold"
VALID_FROM = "2023-01-01"
TEST_FROM = "2023-07-01"
TRAIN_COLUMNS = ["day", "close", "label", "label_close", "label_day", "split"]


def panel_from_bars(merged: DataFrame, target: str | None = TARGET, factors=features.FACTORS) -> DataFrame:
    """Sessions of ``target`` (None: of every instrument) with fluctuation, rolling and factor-return features."""
    rows = features.factor_returns(merged, factors)
    if target is not None:
        rows = rows.filter(F.col("instrument") == target)
    return features.rolling_features(features.fluctuation_features(rows))


def panel(spark: SparkSession, base: str, target: str | None = TARGET) -> DataFrame:
    return panel_from_bars(analytics.bars(spark, base, crawls=True), target)


def labelled(sessions: DataFrame, horizon: int = 1) -> DataFrame:
    """Labelled, split training rows with their features, materialised in the checkpoint folder."""
    t = models.training_set(sessions, models.FEATURES, VALID_FROM, TEST_FROM, horizon)
    return session.cut_lineage(t.select(*TRAIN_COLUMNS, *models.FEATURES, "instrument"))


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    return labelled(panel(spark, base))


def training_set(spark: SparkSession, base: str) -> DataFrame:
    return training_rows(spark, base).select(*TRAIN_COLUMNS)


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def _empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def fit_linear(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares coefficients of next-session return on the features: one row per term."""
    train = _train(training_rows(spark, base))
    if _empty(train):
        return spark.createDataFrame([], "term string, coef double")
    return spark.createDataFrame(models.linear_terms(models.fit_linear(train)), "term string, coef double")


def fit_tree(spark: SparkSession, base: str, max_depth: int = 4) -> DataFrame:
    """Regression tree: feature importances with the tree's depth and node count."""
    train = _train(training_rows(spark, base))
    if _empty(train):
        return spark.createDataFrame([], "feature string, importance double, depth int, nodes int")
    m = models.fit_tree(train, max_depth=max_depth)
    tree = m.stages[-1]
    rows = [(f, v, int(tree.depth), int(tree.numNodes)) for f, v in models.tree_importances(m)]
    return spark.createDataFrame(rows, "feature string, importance double, depth int, nodes int")


def fit_network(spark: SparkSession, base: str, hidden: int = 8, max_iter: int = 60) -> DataFrame:
    """Feed-forward network trained data-parallel: the squared loss at each iteration."""
    train = _train(training_rows(spark, base))
    if _empty(train):
        return spark.createDataFrame([], "iteration int, loss double")
    m = models.fit_network(train, hidden=hidden, max_iter=max_iter)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(m.losses)], "iteration int, loss double")


def fitted_models(rows: DataFrame, max_iter: int = 60) -> dict:
    """The linear model, the tree and the network fitted on the train split (none without train rows)."""
    train = _train(rows)
    if _empty(train):
        return {}
    return {"linear": models.fit_linear(train), "tree": models.fit_tree(train),
            "network": models.fit_network(train, max_iter=max_iter)}


def evaluate_models(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(spark, base)
    return models.evaluate(models.predictions(rows, fitted_models(rows)))


def select_model(spark: SparkSession, base: str) -> DataFrame:
    return models.select_model(evaluate_models(spark, base))


def save_models(spark: SparkSession, fitted: dict, folder: str) -> None:
    for name, m in fitted.items():
        if isinstance(m, models.NetworkModel):
            m.save(spark, f"{folder}/{name}")
        else:
            m.write().overwrite().save(f"{folder}/{name}")


def load_model(spark: SparkSession, folder: str, name: str):
    if name == "network":
        return models.NetworkModel.load(spark, f"{folder}/{name}")
    from pyspark.ml import PipelineModel
    return PipelineModel.load(f"{folder}/{name}")


def model_training_run(spark: SparkSession, base: str, folder: str | None = None,
                       sessions: DataFrame | None = None) -> DataFrame:
    """Fit, evaluate and save all models; metrics per model and split with the selected model flagged.

    Models are saved under ``folder`` (a fresh run folder by default) together
    with the metrics and the name of the selected model.  ``sessions`` is the
    target's panel, where the caller has built it already.
    """
    root = folder or session.run_folder(spark, "models")
    rows = labelled(panel(spark, base) if sessions is None else sessions)
    fitted = fitted_models(rows)
    save_models(spark, fitted, root)
    metrics = session.cut_lineage(models.evaluate(models.predictions(rows, fitted)))
    chosen = models.select_model(metrics).select("model").withColumn("selected", F.lit(True))
    out = metrics.join(chosen, on="model", how="left").withColumn("selected", F.coalesce("selected", F.lit(False)))
    out.write.mode("overwrite").parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def batch_forecast_next_session(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Score the latest session of the target with the selected saved model.

    Without ``folder`` the models are trained and saved first; with it the
    saved models and metrics are loaded.
    """
    p = session.cut_lineage(panel(spark, base))  # one row a session; training and scoring both read it
    if folder is None:
        folder = session.run_folder(spark, "models")
        model_training_run(spark, base, folder, p)
    metrics = spark.read.parquet(f"{folder}/metrics")
    name = metrics.filter("selected").select("model").first()
    name = name[0] if name else "no_change"
    for c in models.FEATURES:
        p = p.filter(F.col(c).isNotNull())
    latest = p.groupBy("instrument").agg(F.max("day").alias("day")).join(p, on=["instrument", "day"])
    if name == "no_change":
        scored = latest.withColumn("prediction", F.lit(0.0))
    else:
        scored = load_model(spark, folder, name).transform(latest)
    return scored.select("instrument", "day", "close", F.lit(name).alias("model"),
                         F.col("prediction").cast("double").alias("prediction"),
                         models.forecast(F.col("prediction").cast("double")).alias("forecast_close"))


def walk_forward_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-sample forecasts from monthly least-squares refits on all earlier sessions."""
    return models.walk_forward(training_rows(spark, base))


def tree_depth_search(spark: SparkSession, base: str, depths=range(2, 11)) -> DataFrame:
    """Validation RMSE of the price forecast for each tree depth, the best depth flagged."""
    rows = training_rows(spark, base)
    train = _train(rows)
    valid = rows.filter(F.col("split") == "valid")
    results = []
    if _empty(train):
        depths = []
    for d in depths:
        m = models.fit_tree(train, max_depth=d)
        r = models.evaluate(models.predictions(valid, {"tree": m}).filter(F.col("model") == "tree")).first()
        results.append((int(d), float(r["rmse"]) if r and r["rmse"] is not None else None))
    scored = [r for r in results if r[1] is not None]
    best = min(scored, key=lambda r: (r[1], r[0]))[0] if scored else None
    return spark.createDataFrame([(d, v, d == best) for d, v in results], "depth int, valid_rmse double, chosen boolean")


def forecast_accuracy_by_horizon(spark: SparkSession, base: str, horizons=range(1, 6)) -> DataFrame:
    """Test errors of price forecasts several sessions ahead, per model, beside those of the unchanged price.

    Each horizon has models of its own; the horizons are fitted side by side, since each fit is a series of short jobs.
    """
    sessions = session.cut_lineage(panel(spark, base))

    def errors(horizon: int) -> DataFrame:
        rows = labelled(sessions, horizon)
        test = rows.filter(F.col("split") == "test")
        return (models.errors_beside_no_change(models.predictions(test, fitted_models(rows)))
                .withColumn("horizon", F.lit(horizon)))

    with ThreadPool(len(horizons)) as pool:
        parts = pool.map(inheritable_thread_target(spark)(errors), horizons)
    return reduce(DataFrame.unionByName, parts).select("model", "horizon", "n", "rmse", "mae", "mape", "dir_acc",
                                                       "base_rmse", "base_mae", "base_mape")


def pooled_forecast_models(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Models trained on all instruments together: their test errors per instrument.

    The models are saved under ``folder`` (a fresh run folder by default) for later scoring.
    """
    rows = labelled(panel(spark, base, target=None))
    fitted = fitted_models(rows)
    save_models(spark, fitted, folder or session.run_folder(spark, "pooled-models"))
    test = rows.filter(F.col("split") == "test")
    return (models.errors_beside_no_change(models.predictions(test, fitted), "instrument")
            .select("model", "instrument", "n", "mape", "dir_acc", "base_mape"))


def factor_screening(spark: SparkSession, base: str) -> DataFrame:
    """Which instruments help to forecast the target: test error without and with each one's return as a feature."""
    own = ["ret", "ret_lag_1", "vol_5"]
    merged = analytics.bars(spark, base, crawls=True)
    names = [r[0] for r in merged.select("instrument").distinct().collect() if r[0] not in (None, TARGET)]
    target = features.rolling_features(features.fluctuation_features(merged.filter(F.col("instrument") == TARGET)))
    target = models.label_sessions(target).select("day", "label", "label_day", *own)
    aligned = features.align_factors(merged, TARGET, names).select("day", F.col("factor").alias("candidate"),
                                                                   F.col("factor_ret").alias("x"))
    test_from = F.lit(TEST_FROM).cast("date")
    rows = aligned.join(target, "day").dropna(subset=["x", "label", *own])
    return models.screen_factors(rows.withColumns({"is_train": F.col("label_day") < test_from,
                                                   "is_test": F.col("day") >= test_from}), own)


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each instrument's model features have moved since the sessions that models learn from."""
    return analysis.feature_drift(labelled(panel(spark, base, target=None)), models.FEATURES)


def gold_forecast_range(spark: SparkSession, base: str) -> DataFrame:
    """Gold's next-session price with a range that should hold nine times in ten, beside what came on past sessions."""
    sessions = session.cut_lineage(panel(spark, base))
    rows = labelled(sessions)
    latest = (sessions.join(sessions.agg(F.max("day").alias("day")), "day").dropna(subset=list(models.FEATURES))
              .withColumns({"label": F.lit(None).cast("double"), "label_close": F.lit(None).cast("decimal(18,4)"),
                            "label_day": F.lit(None).cast("date"), "split": F.lit(None).cast("string")}))
    preds = models.predictions(rows.unionByName(latest.select(*rows.columns)), fitted_models(rows))
    return models.forecast_ranges(preds.filter("model != 'no_change'"))
