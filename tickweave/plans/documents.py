"""Jobs that write to the document store and the message sink, then read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from tickweave import session
from tickweave.operators import series
from tickweave.plans import messages as msg
from tickweave.sinks import documents, store
from tickweave.sources import tables


def upsert_bar_documents(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Latest bars upserted twice as documents; the second write changes nothing."""
    path = path or f"{session.run_folder(spark, 'documents')}/bars"
    bars = session.cut_lineage(msg.latest_bar_per_day(spark, base))
    documents.upsert_documents(bars, path)
    documents.upsert_documents(bars, path)
    return documents.read_documents(spark, path)


def bars_document_sync(spark: SparkSession, base: str, split_at: str = "2024-02-15",
                       path: str | None = None) -> DataFrame:
    """A bars store built from messages before ``split_at``, then synced with the later batch (twice)."""
    path = path or f"{session.run_folder(spark, 'bars-sync')}/bars"
    keys, order = ["instrument", "day"], ["seen_at", "seq"]
    cols = ["instrument", "day", "open", "high", "low", "close", "volume", "pct", "seen_at", "seq"]
    first = series.latest_bar_per_day(msg.valid_bars(spark, base, before=split_at)).select(*cols)
    store.upsert(first, path, keys, order, ["instrument"])
    batch = session.cut_lineage(series.latest_bar_per_day(msg.valid_bars(spark, base, since=split_at)).select(*cols))
    store.upsert(batch, path, keys, order, ["instrument"])
    store.upsert(batch, path, keys, order, ["instrument"])
    return spark.read.parquet(path).select("instrument", "day", "close", "seen_at", "seq")


def publish_messages(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The stored messages published to a folder partitioned by topic, read back from the sink."""
    path = path or f"{session.run_folder(spark, 'published')}/messages"
    store.publish_messages(tables.messages(spark, base), "parquet", path)
    return store.read_published(spark, path)



