"""Jobs over captured pages: routing, extraction, the live quote capture, the history
backfill into the bars store, the standalone archive and the index board.

Pages are routed by exact url against the broadcast feeds table and filtered on
their kind before any HTML is parsed, so each page is parsed by the one
extractor it needs, and the ``html`` column never leaves the extraction task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave import session
from tickweave.functions import parsing
from tickweave.operators import audits, pages, records, series
from tickweave.sinks import store
from tickweave.sources import tables

DEFAULT_START = "2015-01-01"
BOARD_TZ = "Asia/Ho_Chi_Minh"


def routed(spark: SparkSession, base: str) -> DataFrame:
    return pages.route_pages(tables.read(spark, base, "captured_pages"), tables.feeds(spark, base))


def route_pages(spark: SparkSession, base: str) -> DataFrame:
    return routed(spark, base).select("page_id", "url", "instrument", "kind", "topic", "start_date", "fetched_at")


def read_captured_pages(spark: SparkSession, base: str, since=None, until=None) -> DataFrame:
    """Pages with ``since <= fetched_at < until`` read with the enforced page schema."""
    return tables.read_pages(spark, tables.path_of(base, "captured_pages"), since, until)


def extract_quotes(spark: SparkSession, base: str) -> DataFrame:
    q = pages.extract_quotes(routed(spark, base))
    return q.select("page_id", "instrument", "price", "change", "percentChange", "datetime", "error")


def extract_history(spark: SparkSession, base: str) -> DataFrame:
    h = pages.extract_history(routed(spark, base))
    return h.select("page_id", "row_no", "instrument", *records.HISTORY_FIELDS, "error")


def extract_board(spark: SparkSession, base: str) -> DataFrame:
    b = pages.extract_board(routed(spark, base))
    return b.select("page_id", "row_no", "indice", "last", "high", "low", "change", "percent", "time", "error")


def board_capture_date(spark: SparkSession, base: str, tz: str = BOARD_TZ) -> DataFrame:
    r = routed(spark, base).filter(F.col("kind") == "board")
    return pages.stamp_capture_date(r, tz).select("page_id", "date")


def ingest_report(spark: SparkSession, base: str) -> DataFrame:
    return pages.ingest_report(routed(spark, base))


def live_quote_capture(spark: SparkSession, base: str, sink: str = "parquet", path: str | None = None,
                       options: dict | None = None) -> DataFrame:
    """Quote messages from quote pages with a header block, as the live collector publishes them.

    The messages are written grouped by topic: to Kafka (``sink='kafka'``, every
    replica acknowledging) or to a Parquet folder partitioned by topic (by default
    a fresh run folder, read back here).  A failed write fails the job.
    """
    q = pages.extract_quotes(routed(spark, base), passthrough=("page_id", "instrument", "topic", "kind"))
    q = q.filter(F.col("header"))
    m = records.encode_messages(q).select("page_id", "topic", "key", "value")
    if sink == "kafka":
        store.publish_messages(m, sink, None, options)
        return m
    path = path or f"{session.run_folder(spark, 'quote-messages')}/messages"
    m.write.mode("append").partitionBy("topic").parquet(path)
    return spark.read.schema("page_id bigint, key string, value string, topic string").parquet(path) \
        .select("page_id", "topic", "key", "value")


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Topic messages of every raw quote and history record extracted from pages."""
    r = routed(spark, base)
    q = pages.extract_quotes(r, passthrough=("page_id", "instrument", "topic", "kind"))
    q = q.select("page_id", F.lit(0).alias("row_no"), "topic", "kind", *records.QUOTE_FIELDS,
                 *[F.lit(None).cast("string").alias(c) for c in records.HISTORY_FIELDS])
    h = pages.extract_history(r, passthrough=("page_id", "instrument", "topic", "kind"))
    h = h.select("page_id", "row_no", "topic", "kind", *[F.lit(None).cast("string").alias(c)
                                                          for c in records.QUOTE_FIELDS], *records.HISTORY_FIELDS)
    return records.encode_messages(q.unionByName(h)).select("page_id", "row_no", "topic", "key", "value")


def history_rows(spark: SparkSession, base: str, instruments=None) -> DataFrame:
    """Typed history rows of history pages with their rejection reason and capture order.

    Only pages of ``instruments`` are parsed, if given.
    """
    r = routed(spark, base)
    if instruments is not None:
        r = r.filter(F.col("instrument").isin(list(instruments)))
    h = pages.extract_history(r, passthrough=("page_id", "instrument", "fetched_at", "start_date", "decimal_sep",
                                              "group_sep", "date_format"))
    t = records.type_bars(h)
    return records.with_reason(t, records.bar_reason())


def _since(rows: DataFrame, start=None, end=None) -> DataFrame:
    lo = F.coalesce(F.col("start_date"), F.lit(DEFAULT_START).cast("date")) if start is None else \
        F.lit(start).cast("date")
    cond = F.col("day") >= lo
    if end is not None:
        cond = cond & (F.col("day") <= F.lit(end).cast("date"))
    return rows.filter(cond)


def history_since(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Valid history rows from each feed's start date (or ``start``) up to ``end``, both inclusive."""
    v = history_rows(spark, base).filter(F.col("reason").isNull())
    return _since(v, start, end).select("page_id", "row_no", "instrument", "day", "close")


def latest_page_bars(valid: DataFrame) -> DataFrame:
    """One bar per (instrument, day): latest fetch, then greatest page id, then first row of the page."""
    v = valid.withColumn("seen_at", F.col("fetched_at")).withColumn("seq", F.col("page_id")) \
        .withColumn("_first_row", -F.col("row_no"))
    b = series.keep_latest(v, ["instrument", "day"], ["seen_at", "seq", "_first_row"], list(series.BAR_VALUES))
    return b.select("instrument", "day", "open", "high", "low", "close", "volume", "pct", "seen_at", "seq")


def history_bars(spark: SparkSession, base: str) -> DataFrame:
    """The clean bars of history pages, before they are stored."""
    valid = history_rows(spark, base).filter(F.col("reason").isNull())
    return latest_page_bars(_since(valid))


def history_backfill(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """Build or refresh the bars store from history pages and return the stored bars.

    Rejected rows go to a quarantine table, the bars are upserted by
    (instrument, day) so a rerun leaves the store unchanged, and a report per
    history feed is written beside them.
    """
    root = store_path or session.run_folder(spark, "bars-store")
    # Extracted rows are written once to the checkpoint folder: the quarantine, the
    # report and the bars all read them, and the pages are parsed only once.
    rows = session.cut_lineage(history_rows(spark, base))
    (rows.filter(F.col("reason").isNotNull())
     .select("page_id", "row_no", "instrument", "day", "close", "reason")
     .write.mode("append").parquet(f"{root}/quarantine"))
    pages.ingest_report(routed(spark, base), rows).write.mode("overwrite").parquet(f"{root}/ingest_report")
    bars = latest_page_bars(_since(rows.filter(F.col("reason").isNull())))
    store.upsert(bars, f"{root}/bars", ["instrument", "day"], ["seen_at", "seq"], ["instrument"])
    return spark.read.parquet(f"{root}/bars").select("instrument", "day", "open", "high", "low", "close", "volume",
                                                    "pct", "seen_at", "seq")


def daily_returns(spark: SparkSession, base: str, start: str = DEFAULT_START, instruments=None) -> DataFrame:
    """Per instrument and day since ``start``: clean close from history pages, one-session return and
    the mean close of this and the four previous sessions (null until five exist).

    A history row counts when its date and close parse and its high is not below
    its low; other cells that fail to parse only leave their own value empty.
    """
    rows = history_rows(spark, base, instruments)
    valid = rows.filter(F.col("day").isNotNull() & F.col("close").isNotNull()
                        & ~F.coalesce(F.col("high") < F.col("low"), F.lit(False)))
    b = latest_page_bars(valid).filter(F.col("day") >= F.lit(start).cast("date"))
    w = Window.partitionBy("instrument").orderBy("day")
    prev = F.lag("close", 1).over(w)
    ret = F.when(prev != 0, (F.col("close") - prev).cast("double") / F.abs(prev).cast("double"))
    frame = w.rowsBetween(-4, 0)
    avg5 = F.when(F.count(F.lit(1)).over(frame) == 5, F.avg(F.col("close").cast("double")).over(frame))
    return b.select("instrument", "day", "close", ret.alias("ret"), avg5.alias("avg5"))


def gold_daily_returns(spark: SparkSession, base: str, start: str = DEFAULT_START,
                       instrument: str = "gold") -> DataFrame:
    """Daily close, one-session return and trailing five-session mean close of one instrument."""
    return daily_returns(spark, base, start, [instrument]).drop("instrument")


def standalone_history_archive(spark: SparkSession, base: str, archive_path: str | None = None) -> DataFrame:
    """Raw history records of history pages, appended to a JSON Lines archive by file and kind.

    Nothing is deduplicated; rows with fewer than seven cells are not archived.
    The archive and a report per history feed are written under ``archive_path``
    (a fresh run folder by default); earlier archive files are never rewritten.
    """
    root = archive_path or session.run_folder(spark, "history-archive")
    r = routed(spark, base)
    # Kept in the checkpoint folder: the archive, the report and the result read the same rows.
    h = session.cut_lineage(pages.extract_history(r, passthrough=("page_id", "instrument", "file")))
    rec = (h.filter(F.col("error").isNull())
           .select("page_id", "row_no", "instrument", "file", *records.HISTORY_FIELDS))
    store.append_json(rec.withColumn("kind", F.lit("history")), f"{root}/archive", ("file", "kind"))
    pages.ingest_report(r, h).write.mode("overwrite").parquet(f"{root}/report")
    return rec


def board_rows(spark: SparkSession, base: str, tz: str = BOARD_TZ) -> DataFrame:
    """Typed, valid index-board rows with the instrument named by the board and the capture day."""
    r = routed(spark, base)
    b = pages.extract_board(r, passthrough=("page_id", "fetched_at"))
    b = b.filter(F.col("error").isNull() & F.col("time").isNotNull())
    fields = [parsing.number("price", "last"), parsing.number("high"), parsing.number("low"),
              parsing.number("change"), parsing.number("pct", "percent"), parsing.timestamp("ts", "time")]
    t = parsing.type_fields(b, fields, ["page_id", "row_no", "indice", "fetched_at"], ",", ".", prior_error=None)
    t = t.filter(F.col("error").isNull())
    names = tables.instruments(spark, base).select("instrument", F.col("display_name").alias("indice"))
    t = t.join(names, on="indice", how="left")
    day = F.to_date(F.from_utc_timestamp(F.col("fetched_at"), tz))
    return t.select("page_id", "row_no", "indice", "instrument", "ts", day.alias("capture_day"), "price", "high",
                    "low", "change", "pct")


def board_capture(spark: SparkSession, base: str, tz: str = BOARD_TZ) -> DataFrame:
    return board_rows(spark, base, tz)


def board_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Latest reading per index and capture day: greatest ts, then page id, then first row."""
    b = board_rows(spark, base).withColumn("_first_row", -F.col("row_no"))
    best = F.max(F.struct("ts", "page_id", "_first_row", "instrument", "price", "pct")).alias("_b")
    g = b.groupBy("indice", "capture_day").agg(best)
    return g.select("indice", "capture_day", F.col("_b.instrument").alias("instrument"), F.col("_b.ts").alias("ts"),
                    F.col("_b.price").alias("price"), F.col("_b.pct").alias("pct"))


def duplicate_page_captures(spark: SparkSession, base: str) -> DataFrame:
    return audits.duplicate_pages(tables.read(spark, base, "captured_pages"))


def quote_page_days(spark: SparkSession, base: str) -> DataFrame:
    """(instrument, day) of quote pages without error whose quote time parses."""
    q = pages.extract_quotes(routed(spark, base))
    t = parsing.type_fields(q.filter(F.col("error").isNull()), [parsing.timestamp("ts", "datetime")],
                            ["instrument"], prior_error=None)
    return t.filter(F.col("ts").isNotNull()).select("instrument", F.to_date("ts").alias("day"))
