"""Exact search for the largest inner products, with vectors grouped by length.

A query that already knows k products of at least t needs, among vectors of length l, only those whose cosine with it
reaches t / (its length * l).  Where that local threshold is high, one coordinate rules out most of a group; where it is
low, the length alone prunes; above 1 the whole group is skipped.  Products are computed for what is left.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEEDS = 512  # longest vectors, against which every query gets its first threshold
CANDIDATES, QUERIES = 4096, 16_384  # vectors and queries that meet in one task
BY_COORDINATE = 0.7  # local cosine from which a coordinate prunes more than it costs
FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(x, np.int64) for x in vectors]) if len(vectors) else np.zeros((0, 0), np.int64)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; in floating point, which is faster, as long as it holds every sum exactly."""
    largest = [int(np.abs(x).max(initial=0)) for x in (queries, vectors)]
    if queries.shape[1] * largest[0] * largest[1] < 1 << 53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def best_in_group(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of one group for each query, or fewer if a query's floor rules them out."""
    vectors = vectors.sort_values(["length", "id"], ascending=[False, True], ignore_index=True)
    q, v = _matrix(queries["vector"]), _matrix(vectors["vector"])
    q_ids, v_ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
    q_length, v_length = queries["length"].to_numpy(), vectors["length"].to_numpy()
    floor = queries["floor"].to_numpy(np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(floor > 0, floor / (q_length * v_length[0]), -1.0)
        least_length = np.where(floor > 0, floor / q_length, -1.0)
    # Rows that share an id take one place in the result together.
    depth = k * int(np.unique(v_ids, return_counts=True)[1].max())
    out = []

    def keep(rows: np.ndarray, columns: np.ndarray) -> None:
        scores = _products(q[rows], v[columns])
        valid = (scores >= floor[rows, None]) & (q_ids[rows, None] != v_ids[columns][None, :])
        ranked = np.where(valid, scores, np.iinfo(np.int64).min)
        if len(columns) > depth:
            valid &= ranked >= np.partition(ranked, -depth, axis=1)[:, -depth, None]
        a, b = np.nonzero(valid)
        found = pd.DataFrame({"query_id": q_ids[rows][a], "vec_id": v_ids[columns][b], "score": scores[a, b]})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found = found.drop_duplicates(["query_id", "vec_id"])
        out.append(found[found.groupby("query_id").cumcount() < k])

    slack = 1e-9  # bounds are floating point; never prune by a rounding error
    by_coordinate = (cosine >= BY_COORDINATE) & (cosine <= 1 + slack)
    by_length = np.flatnonzero(cosine < BY_COORDINATE)
    if len(by_length):
        # Vectors stand by falling length: those long enough for any of these queries come first.
        long_enough = int(np.count_nonzero(v_length >= least_length[by_length].min() * (1 - slack)))
        for part in np.array_split(by_length, math.ceil(len(by_length) / 1024)):
            keep(part, np.arange(long_enough))
    if by_coordinate.any():
        unit = v / np.maximum(v_length, 1e-300)[:, None]
        for row in np.flatnonzero(by_coordinate):
            own = q[row] / q_length[row]
            axis = int(np.abs(own).argmax())
            # Within this angle of the query, a vector's angle to the axis is bounded from both sides.
            angle, width = math.acos(max(-1.0, min(1.0, own[axis]))), math.acos(min(1.0, cosine[row]))
            low, high = math.cos(min(math.pi, angle + width)), math.cos(max(0.0, angle - width))
            near = np.flatnonzero((unit[:, axis] >= low - 1e-7) & (unit[:, axis] <= high + 1e-7)
                                  & (v_length >= least_length[row] * (1 - slack)))
            if len(near):
                keep(np.array([row]), near)
    return pd.concat(out) if out else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "vec_id", "score")})


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id",
                     vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank (from 1), vec_id and score.

    Both tables hold a long ``id_col`` and an array of longs; products must fit a long.  A query is not compared with
    vectors of its own id, nor with those of another number of dimensions.  Equal scores go to the smaller id.  Repeated
    rows count once; of different vectors with one id the best counts.  Null ids and null vectors take no part.

    Vectors of similar length form groups, and large groups are split by a hash, so that a length that all vectors share
    is no hot spot.  Blocks of queries meet every group of their dimension.
    """
    def prepared(df: DataFrame) -> DataFrame:
        squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).dropna()
                .withColumn("length", F.sqrt(squares))
                .withColumn("size", F.size("vector")))

    all_vectors = prepared(vectors).withColumn("group", F.floor(4 * F.log2(F.col("length") + 1)))
    seeds = (all_vectors.select("id", "vector", "length").orderBy(F.desc("length"), "id").limit(SEEDS)).toPandas()
    asked = prepared(queries)
    blocks = max(1, math.ceil(asked.count() / QUERIES))

    @F.pandas_udf("double")
    def first_floor(ids: pd.Series, arrays: pd.Series) -> pd.Series:
        """The k-th best product with the seeds: what is below it cannot be in the result."""
        out = np.full(len(ids), -np.inf)
        sizes, seed_sizes = arrays.map(len).to_numpy(), seeds["vector"].map(len).to_numpy()
        for size in np.unique(sizes):
            own = seeds[seed_sizes == size].drop_duplicates("id")
            if len(own) > k:
                rows = np.flatnonzero(sizes == size)
                scores = _products(_matrix(arrays.iloc[rows]), _matrix(own["vector"])).astype(np.float64)
                scores[ids.to_numpy()[rows][:, None] == own["id"].to_numpy()[None, :]] = -np.inf
                out[rows] = np.partition(scores, -k, axis=1)[:, -k]
        return pd.Series(out)

    # One row for each number of dimensions and class of lengths.
    sizes = F.broadcast(all_vectors.groupBy("size", "group").count()
                        .withColumn("parts", F.ceil(F.col("count") / CANDIDATES).cast("int")))

    def cell() -> Column:
        return F.concat_ws(":", "size", "group", "part", "block").alias("cell")

    asked = (asked.withColumn("floor", first_floor("id", "vector"))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
             .join(sizes, "size").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(cell(), "id", "vector", "length", "floor"))
    placed = (all_vectors.join(sizes, ["size", "group"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .select(cell(), "id", "vector", "length"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "vec_id", "score")})
        return best_in_group(left, right, k)

    found = (asked.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(search, FOUND)
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
