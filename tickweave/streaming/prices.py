"""Captured quote pages as a stream: every quote goes to its topic, and each instrument's current price is kept.

A micro-batch writes its messages, its rejected pages and its quotes under its own id, so a retried batch replaces its own
part only.  The current prices are read from the stored quotes by one aggregation, whatever order they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import session
from tickweave.operators import pages, records, series
from tickweave.sinks import store
from tickweave.sources import tables

TICKS = ("instrument string, ts timestamp, fetched_at timestamp, page_id bigint, price decimal(18,4), "
         "change decimal(18,4), pct decimal(18,4), batch int")


def price_batch(batch: DataFrame, batch_id: int, feeds: DataFrame, root: str, sink: str = "parquet",
                options: dict | None = None) -> None:
    """Publish the quotes of a micro-batch of pages, and store them typed; a failed write fails the batch."""
    routed = pages.route_pages(batch, feeds)
    raw = session.cut_lineage(pages.extract_quotes(
        routed, ("page_id", "instrument", "topic", "kind", "fetched_at", "decimal_sep", "group_sep")))
    messages = records.encode_messages(raw.filter("header")).select("page_id", "topic", "key", "value")
    if sink == "kafka":
        store.publish_messages(messages, sink, None, options)
    else:
        (store.by_size(messages, ["topic"]).write.mode("overwrite").partitionBy("topic")
         .parquet(f"{root}/messages/batch={batch_id}"))
    # An absent change or percent is an empty field of the message, not an error.
    reason = F.when(~F.col("header"), "missing_element").otherwise(records.quote_reason())
    typed = session.cut_lineage(records.with_reason(records.type_quotes(raw.drop("error")), reason))
    (typed.filter(F.col("reason").isNotNull()).select("page_id", "instrument", "fetched_at", "reason")
     .write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}"))
    (series.keep_latest(typed.filter(F.col("reason").isNull()), ["instrument", "ts"], ["fetched_at", "page_id"],
                        ["price", "change", "pct"])
     .write.mode("overwrite").parquet(f"{root}/ticks/batch={batch_id}"))


def follow_prices(spark: SparkSession, source: str, feeds: DataFrame, root: str, max_files: int | None = None,
                  sink: str = "parquet", options: dict | None = None):
    """Start the stream over stored pages; its progress lives in ``root/checkpoint``, where a restart goes on."""
    def run(batch: DataFrame, batch_id: int) -> None:
        price_batch(batch, batch_id, feeds, root, sink, options)

    return (tables.read_stream(spark, source, "captured_pages", max_files).writeStream.foreachBatch(run)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def current_prices(spark: SparkSession, root: str) -> DataFrame:
    """The newest quote of each instrument, from its latest capture, with the number of distinct quote times."""
    values = ["ts", "price", "change", "pct", "page_id", "fetched_at"]
    best = F.max(F.struct("ts", "fetched_at", "page_id", "price", "change", "pct")).alias("best")
    return (spark.read.schema(TICKS).parquet(f"{root}/ticks").groupBy("instrument")
            .agg(best, F.count_distinct("ts").alias("quotes"))
            .select("instrument", *[F.col(f"best.{c}") for c in values], "quotes"))
