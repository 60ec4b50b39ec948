"""The processed-bars document store.

Bars become nested documents keyed by ``_id`` (instrument and day), stored as
Parquet partitioned by instrument and written with the idempotent upsert of
``tickweave.sinks.store``; with a MongoDB connector on the cluster the same
documents can be written with ``format('mongodb')`` and ``replaceDocument``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.sinks import store

DOCUMENT_COLUMNS = ["_id", "instrument", "day", "price", "volume", "pct"]


def bar_documents(bars: DataFrame) -> DataFrame:
    """Shape bars as documents: ``_id = instrument|yyyy-MM-dd``, prices nested under ``price``."""
    doc_id = F.concat_ws("|", F.col("instrument"), F.date_format("day", "yyyy-MM-dd"))
    price = F.struct(*[F.col(c).cast("decimal(18,4)").alias(c) for c in ("open", "high", "low", "close")])
    return bars.select(doc_id.alias("_id"), "instrument", "day", price.alias("price"), "volume", "pct",
                       "seen_at", "seq")


def upsert_documents(bars: DataFrame, path: str) -> int:
    """Replace stored documents by ``_id`` when the incoming bar is a newer capture."""
    return store.upsert(bar_documents(bars), path, ["_id"], ["seen_at", "seq"], ["instrument"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*DOCUMENT_COLUMNS)


def upsert_mongodb(bars: DataFrame, options: dict) -> None:
    """Write documents to MongoDB, replacing each by ``_id`` (needs the MongoDB Spark connector)."""
    (bar_documents(bars).drop("seen_at", "seq").write.format("mongodb").mode("append")
     .option("operationType", "replace").option("idFieldList", "_id").options(**options).save())
