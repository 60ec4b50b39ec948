"""Training sets, models and their evaluation.

Models predict the next session's return, because a tree cannot predict a price
above those it was trained on; the price forecast is ``close + abs(close) *
prediction``.  Splits are chronological, never random.

The linear model and the tree are MLlib pipelines.  MLlib has no neural
regressor, so the network is trained here data-parallel: its forward pass and
gradient are Spark column expressions, each iteration is one aggregation over
the cached training rows, and the driver only holds the weights.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("ret", "ret_lag_1", "vol_5", "oil_ret", "dxy_ret", "spx_ret")
SPLITS = ("train", "valid", "test")


def split_of(day: Column, valid_from: str, test_from: str) -> Column:
    return (F.when(day < F.lit(valid_from).cast("date"), "train")
            .when(day < F.lit(test_from).cast("date"), "valid").otherwise("test"))


def _split_rank(split: Column) -> Column:
    return F.when(split == "train", 0).when(split == "valid", 1).otherwise(2)


def label_sessions(panel: DataFrame, horizon: int = 1) -> DataFrame:
    """Add ``label_day``, ``label_close`` and ``label`` from the session ``horizon`` sessions later."""
    w = Window.partitionBy("instrument").orderBy("day")
    p = panel.withColumn("label_day", F.lead("day", horizon).over(w)) \
        .withColumn("label_close", F.lead("close", horizon).over(w))
    label = F.when(F.col("close") != 0, (F.col("label_close") - F.col("close")).cast("double")
                   / F.abs(F.col("close")).cast("double"))
    return p.withColumn("label", label)


def training_set(panel: DataFrame, features=FEATURES, valid_from: str = "2023-01-01",
                 test_from: str = "2023-07-01", horizon: int = 1) -> DataFrame:
    """Labelled sessions with a chronological ``split``.

    Rows with a null feature or label, a zero close, or a label day in a later
    split than the day itself are dropped, so no label crosses a split boundary.
    """
    p = label_sessions(panel, horizon)
    p = p.withColumn("split", split_of(F.col("day"), valid_from, test_from))
    label_split = split_of(F.col("label_day"), valid_from, test_from)
    keep = F.col("label").isNotNull() & (F.col("close") != 0) & (_split_rank(label_split) <= _split_rank(F.col("split")))
    for c in features:
        keep = keep & F.col(c).isNotNull()
    return p.filter(keep)


def forecast(prediction: Column, close: Column = None) -> Column:
    close = F.col("close") if close is None else close
    return close.cast("double") + F.abs(close.cast("double")) * prediction


def _assembler(features) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def fit_linear(train: DataFrame, features=FEATURES, reg: float = 0.0) -> PipelineModel:
    """Least-squares linear regression with intercept (normal equations)."""
    lr = LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                          solver="normal", regParam=reg, elasticNetParam=0.0, standardization=False)
    return Pipeline(stages=[_assembler(features), lr]).fit(train)


def linear_terms(model: PipelineModel, features=FEATURES) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(features, lr.coefficients)]


def fit_tree(train: DataFrame, features=FEATURES, max_depth: int = 4, seed: int = 7,
             min_instances: int = 5) -> PipelineModel:
    """Regression tree on the features."""
    tree = DecisionTreeRegressor(featuresCol="features", labelCol="label", predictionCol="prediction",
                                 maxDepth=max_depth, minInstancesPerNode=min_instances, seed=seed)
    return Pipeline(stages=[_assembler(features), tree]).fit(train)


class NetworkModel:
    """A fitted feed-forward network: standardised inputs, tanh hidden layer, linear output."""

    def __init__(self, features, mean, scale, y_mean, y_scale, w1, b1, w2, b2, losses=()):
        self.features = list(features)
        self.mean, self.scale = np.asarray(mean, float), np.asarray(scale, float)
        self.y_mean, self.y_scale = float(y_mean), float(y_scale)
        self.w1, self.b1 = np.asarray(w1, float), np.asarray(b1, float)
        self.w2, self.b2 = np.asarray(w2, float), float(b2)
        self.losses = list(losses)

    def _inputs(self) -> list[Column]:
        return [(F.col(f).cast("double") - float(m)) / float(s) for f, m, s in zip(self.features, self.mean,
                                                                                   self.scale)]

    def hidden(self, z: list[Column]) -> list[Column]:
        return [F.tanh(sum((float(self.w1[j, i]) * z[i] for i in range(len(z))), F.lit(float(self.b1[j]))))
                for j in range(len(self.b1))]

    def output(self, h: list[Column]) -> Column:
        return sum((float(self.w2[j]) * h[j] for j in range(len(h))), F.lit(self.b2))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (a return) as a column expression; no Python runs per row."""
        names = [f"_h{j}" for j in range(len(self.b1))]
        z = self._inputs()
        d = df.select("*", *[h.alias(n) for h, n in zip(self.hidden(z), names)])
        pred = self.output([F.col(n) for n in names]) * self.y_scale + self.y_mean
        return d.withColumn("prediction", pred).drop(*names)

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "mean": self.mean.tolist(), "scale": self.scale.tolist(),
                           "y_mean": self.y_mean, "y_scale": self.y_scale, "w1": self.w1.tolist(),
                           "b1": self.b1.tolist(), "w2": self.w2.tolist(), "b2": self.b2})

    @classmethod
    def from_json(cls, text: str) -> "NetworkModel":
        d = json.loads(text)
        return cls(d["features"], d["mean"], d["scale"], d["y_mean"], d["y_scale"], d["w1"], d["b1"], d["w2"],
                   d["b2"])

    def save(self, spark, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark, path: str) -> "NetworkModel":
        return cls.from_json(spark.read.json(path).first()["model"])


def _gradient_sums(d: DataFrame, model: NetworkModel, k: int, hidden: int) -> tuple[float, np.ndarray, ...]:
    """One pass over the rows: loss and gradient sums of the standardised problem.

    The weights travel with the function as data, so Spark compiles the plan once for all iterations.
    """
    w1, b1, w2, b2 = model.w1, model.b1, model.w2, model.b2

    def sums(batches):
        total = np.zeros(3 + 2 * hidden + hidden * k)
        for rows in batches:
            z, y = rows.iloc[:, :k].to_numpy(float), rows["_y"].to_numpy(float)
            h = np.tanh(z @ w1.T + b1)
            e = h @ w2 + b2 - y
            delta = e[:, None] * w2 * (1 - h * h)
            total += np.concatenate([[len(y), e @ e, e.sum()], e @ h, delta.sum(0), (delta.T @ z).ravel()])
        yield pd.DataFrame({"place": np.arange(len(total)), "part": total})

    parts = (d.select(*[f"_z{i}" for i in range(k)], "_y").mapInPandas(sums, "place int, part double")
             .groupBy("place").agg(F.sum("part")).collect())
    vals = np.array([r[1] for r in sorted(parts)]) if parts else np.zeros(3 + 2 * hidden + hidden * k)
    n = max(vals[0], 1.0)
    loss = vals[1] / (2 * n)
    g_b2 = vals[2] / n
    g_w2 = vals[3:3 + hidden] / n
    g_b1 = vals[3 + hidden:3 + 2 * hidden] / n
    g_w1 = vals[3 + 2 * hidden:].reshape(hidden, k) / n
    return loss, g_w1, g_b1, g_w2, g_b2


def fit_network(train: DataFrame, features=FEATURES, hidden: int = 8, max_iter: int = 80, seed: int = 7,
                lr: float = 0.05) -> NetworkModel:
    """Feed-forward network (tanh hidden units, linear output, squared loss) trained by full-batch Adam.

    Standardisation statistics come from one aggregation.  Each iteration sends
    the current weights to the executors, sums the gradients of each partition
    and then of all with one small aggregation, and updates the weights on the
    driver.  ``train`` should be materialised (for example checkpointed), since
    it is read once per iteration.
    """
    features = list(features)
    k = len(features)
    stats = train.agg(*[F.avg(F.col(f).cast("double")) for f in features],
                      *[F.stddev_pop(F.col(f).cast("double")) for f in features],
                      F.avg("label"), F.stddev_pop("label")).first()
    mean = np.array([float(v or 0.0) for v in stats[:k]])
    scale = np.array([float(v) if v else 1.0 for v in stats[k:2 * k]])
    scale[scale == 0] = 1.0
    y_mean = float(stats[2 * k] or 0.0)
    y_scale = float(stats[2 * k + 1] or 1.0) or 1.0
    rng = np.random.default_rng(seed)
    w1 = rng.normal(0.0, 1.0 / math.sqrt(k), (hidden, k))
    b1 = np.zeros(hidden)
    w2 = rng.normal(0.0, 1.0 / math.sqrt(hidden), hidden)
    b2 = 0.0
    model = NetworkModel(features, mean, scale, y_mean, y_scale, w1, b1, w2, b2)
    d = train.select(*[((F.col(f).cast("double") - float(m)) / float(s)).alias(f"_z{i}")
                       for i, (f, m, s) in enumerate(zip(features, mean, scale))],
                     ((F.col("label") - y_mean) / y_scale).alias("_y"))
    params = [w1, b1, w2, np.array([b2])]
    m_t = [np.zeros_like(p) for p in params]
    v_t = [np.zeros_like(p) for p in params]
    beta1, beta2, eps = 0.9, 0.999, 1e-8
    losses = []
    for t in range(1, max_iter + 1):
        loss, g_w1, g_b1, g_w2, g_b2 = _gradient_sums(d, model, k, hidden)
        losses.append(loss)
        grads = [g_w1, g_b1, g_w2, np.array([g_b2])]
        for i, g in enumerate(grads):
            m_t[i] = beta1 * m_t[i] + (1 - beta1) * g
            v_t[i] = beta2 * v_t[i] + (1 - beta2) * g * g
            m_hat = m_t[i] / (1 - beta1 ** t)
            v_hat = v_t[i] / (1 - beta2 ** t)
            params[i] = params[i] - lr * m_hat / (np.sqrt(v_hat) + eps)
        model = NetworkModel(features, mean, scale, y_mean, y_scale, params[0], params[1], params[2],
                             float(params[3][0]), losses)
    return model


def predictions(rows: DataFrame, models: dict) -> DataFrame:
    """Rows with ``model`` and ``prediction`` for each named model, plus the ``no_change`` baseline."""
    cols = ["instrument", "day", "close", "label", "label_close", "label_day", "split"]
    out = rows.select(*cols, F.lit("no_change").alias("model"), F.lit(0.0).alias("prediction"))
    for name, m in models.items():
        p = m.transform(rows).select(*cols, F.lit(name).alias("model"), F.col("prediction").cast("double"))
        out = out.unionByName(p)
    return out


def price_errors(forecasts: Column, actual: Column, close: Column) -> dict[str, Column]:
    """Aggregates that compare price forecasts with the prices that came; ``close`` is the price forecast from."""
    err = forecasts - actual
    same_dir = F.signum(forecasts - close) == F.signum(actual - close)
    return {"rmse": F.sqrt(F.avg(err * err)), "mae": F.avg(F.abs(err)),
            "mape": F.avg(F.when(actual != 0, F.abs(err) / F.abs(actual))), "dir_acc": F.avg(same_dir.cast("double"))}


def errors_beside_no_change(preds: DataFrame, *keys: str) -> DataFrame:
    """Errors of each model per ``keys``, and as ``base_<error>`` those of the unchanged price on the same rows."""
    close, actual = F.col("close").cast("double"), F.col("label_close").cast("double")
    own, base = price_errors(forecast(F.col("prediction")), actual, close), price_errors(close, actual, close)
    return (preds.filter("model != 'no_change'").groupBy("model", *keys)
            .agg(F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, c in own.items()],
                 *[c.alias(f"base_{name}") for name, c in base.items()]))


def evaluate(preds: DataFrame) -> DataFrame:
    """Error metrics of the price forecast per model and split."""
    fc = forecast(F.col("prediction"))
    actual = F.col("label_close").cast("double")
    close = F.col("close").cast("double")
    p = preds.select("model", "split", fc.alias("_f"), actual.alias("_a"), close.alias("_c"))
    mean_a = F.avg("_a").over(Window.partitionBy("split", "model"))
    p = p.withColumn("_ma", mean_a)
    err = F.col("_f") - F.col("_a")
    sst = F.sum((F.col("_a") - F.col("_ma")) ** 2)
    errors = price_errors(F.col("_f"), F.col("_a"), F.col("_c"))
    return p.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("n"), *[errors[c].alias(c) for c in ("rmse", "mae", "mape")],
        F.when(sst != 0, 1 - F.sum(err * err) / sst).alias("r2"), errors["dir_acc"].alias("dir_acc"))


def forecast_ranges(preds: DataFrame, hold: float = 0.9) -> DataFrame:
    """Price forecasts of the test rows and of rows without a split, with a range that should ``hold`` so often.

    The range of each model is as wide as its errors on the valid rows, which it has not learnt from, were in that share
    of them (split conformal prediction).  With too few valid rows for the share there is no range.
    """
    k = F.ceil(F.round(F.lit(hold) * (F.count("miss") + 1), 9)).cast("int")
    # One number for each session and model: bounded by the calendar.
    miss = F.abs(F.col("label") - F.col("prediction")).alias("miss")
    width = (preds.filter("split = 'valid'").select("model", miss).groupBy("model")
             .agg(F.sort_array(F.collect_list("miss")).alias("misses"), k.alias("k"))
             .select("model", F.when(F.col("k") <= F.size("misses"), F.get("misses", F.col("k") - 1)).alias("width")))
    size = F.abs(F.col("close").cast("double"))
    rows = (preds.filter("split is null or split = 'test'").join(width, "model", "left")
            .withColumn("forecast", forecast(F.col("prediction")))
            .withColumns({"low": F.col("forecast") - size * F.col("width"), "high": F.col("forecast") + size * F.col("width")}))
    return rows.select("model", "day", "label_day", "close", "forecast", "low", "high", F.col("label_close").alias("actual"),
                       F.col("label_close").cast("double").between(F.col("low"), F.col("high")).alias("inside"))


def select_model(metrics: DataFrame, metric: str = "rmse") -> DataFrame:
    """The model with the smallest validation metric (ties by name) and its test metrics."""
    valid = metrics.filter((F.col("split") == "valid") & F.col(metric).isNotNull())
    best = valid.orderBy(F.col(metric).asc(), F.col("model").asc()).limit(1) \
        .select("model", F.col(metric).alias(f"valid_{metric}"))
    test = metrics.filter(F.col("split") == "test").select(
        "model", F.col("rmse").alias("test_rmse"), F.col("mae").alias("test_mae"),
        F.col("dir_acc").alias("test_dir_acc"))
    return best.join(test, on="model", how="left")


def normal_equation_sums(rows: DataFrame, features, key: Column) -> DataFrame:
    """Per ``key``: n and the sums of x x' and x y, with x = (1, features...)."""
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col("label")
    aggs = [F.count(F.lit(1)).cast("double").alias("n")]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(len(xs)) for j in range(i, len(xs))]
    aggs += [F.sum(xs[i] * y).alias(f"xy_{i}") for i in range(len(xs))]
    return rows.groupBy(key.alias("month")).agg(*aggs)


def solve_normal_equations(k: int):
    """Grouped-map function: least-squares coefficients from accumulated sums (minimum-norm when singular)."""
    p = k + 1

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            a = np.zeros((p, p))
            for i in range(p):
                for j in range(i, p):
                    a[i, j] = a[j, i] = r[f"xx_{i}_{j}"]
            b = np.array([r[f"xy_{i}"] for i in range(p)])
            coef = np.linalg.lstsq(a, b, rcond=None)[0] if r["n"] > p else np.full(p, np.nan)
            out.append({"month": r["month"], "n_train": int(r["n"]),
                        **{f"b{i}": float(coef[i]) for i in range(p)}})
        return pd.DataFrame(out, columns=["month", "n_train"] + [f"b{i}" for i in range(p)])
    return run


def walk_forward(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Monthly refits of least squares on all earlier sessions, scored on the following month.

    A session trains the months after the one holding its label day, so no
    label from the scored month is used.  Sums of x x' and x y per month are
    accumulated over months with a window over the small month table, each
    month's system is solved in a grouped-map task, and the coefficients are
    joined back to the sessions of that month.
    """
    features = list(features)
    k = len(features)
    avail = F.add_months(F.trunc("label_day", "month"), 1)
    contrib = normal_equation_sums(rows, features, avail)
    months = rows.select(F.trunc("day", "month").alias("month")).distinct()
    sums = [c for c in contrib.columns if c != "month"]
    table = months.join(contrib, on="month", how="full").na.fill(0.0, subset=sums)
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = table.select("month", *[F.sum(c).over(w).alias(c) for c in sums])
    schema = "month date, n_train long, " + ", ".join(f"b{i} double" for i in range(k + 1))
    coefs = cum.groupBy("month").applyInPandas(solve_normal_equations(k), schema)
    scored = rows.withColumn("month", F.trunc("day", "month")).join(coefs, on="month", how="inner")
    pred = sum((F.col(f"b{i + 1}") * F.col(f).cast("double") for i, f in enumerate(features)), F.col("b0"))
    return (scored.filter(F.col("n_train") > k + 1)
            .select("day", "month", "close", "label", "label_close", "n_train", pred.alias("prediction"),
                    forecast(pred).alias("forecast_close")))


SCREENED = "candidate string, n_train long, n_test long, rmse_without double, rmse_with double, coef double"


def screen_factors(rows: DataFrame, features, min_train: int = 100) -> DataFrame:
    """Test error of least squares on ``features``, without and with each candidate's own column ``x``.

    ``rows`` hold candidate, x, the features, label and the flags is_train and is_test, one row per candidate and
    session: a candidate's rows are bounded by the calendar and fit one task.  Candidates with fewer than ``min_train``
    training rows or without a test row are left out; a constant x has no coefficient and no error.
    """
    features = list(features)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train, test = pdf[pdf["is_train"]], pdf[pdf["is_test"]]
        if len(train) < min_train or not len(test):
            return pd.DataFrame(columns=[c.split()[0] for c in SCREENED.split(", ")])

        def errors(cols: list[str]) -> tuple[float, float]:
            a, b = (np.column_stack([np.ones(len(p)), p[cols].to_numpy(float)]) for p in (train, test))
            coef = np.linalg.lstsq(a, train["label"].to_numpy(float), rcond=None)[0]
            return float(np.sqrt(np.mean((b @ coef - test["label"].to_numpy(float)) ** 2))), float(coef[-1])

        with_x = errors([*features, "x"]) if train["x"].nunique() > 1 else (None, None)
        return pd.DataFrame([(pdf["candidate"].iloc[0], len(train), len(test), errors(features)[0], *with_x)],
                            columns=[c.split()[0] for c in SCREENED.split(", ")])
    return rows.groupBy("candidate").applyInPandas(fit, SCREENED)


def tree_importances(model: PipelineModel, features=FEATURES) -> list[tuple[str, float]]:
    tree = model.stages[-1]
    imp = tree.featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, imp)]
