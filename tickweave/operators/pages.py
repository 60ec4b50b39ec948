"""Routing and extraction of captured pages.

Pages are routed to feeds by an exact url match against the small feeds table
(broadcast after a size check).  Extraction parses each page once inside a
``mapInPandas`` task; filters on the route and column pruning happen before the
Python step, and the ``html`` column never leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tickweave.functions import pages as html_pages

ROUTE_COLUMNS = ["instrument", "kind", "topic", "file", "start_date", "decimal_sep", "group_sep", "date_format"]


def route_pages(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Attach each page's feed (instrument, kind, topic, file, start date, formats).

    Exact url equality: case, query string, fragment and trailing slash all count.
    Pages of unknown urls keep null feed columns; no page is dropped or repeated
    because feed urls are unique.
    """
    f = feeds.select("url", *ROUTE_COLUMNS)
    return pages.join(f, on="url", how="left")


def _out_schema(df: DataFrame, passthrough: list[str], fields: list[tuple[str, object]]) -> StructType:
    base = [df.schema[c] for c in passthrough]
    return StructType(base + [StructField(n, t, True) for n, t in fields])


_QUOTE_FIELDS = [("header", BooleanType()), ("price", StringType()), ("change", StringType()),
                 ("percentChange", StringType()), ("datetime", StringType()), ("error", StringType())]
_HISTORY_FIELDS = ([("row_no", IntegerType())] + [(n, StringType()) for n in html_pages.HISTORY_FIELDS]
                   + [("cells", IntegerType()), ("error", StringType())])
_BOARD_FIELDS = ([("row_no", IntegerType()), ("indice", StringType())]
                 + [(n, StringType()) for n in html_pages.BOARD_FIELDS]
                 + [("time", StringType()), ("cells", IntegerType()), ("error", StringType())])
_SUMMARY_FIELDS = [("records", LongType()), ("errors", LongType()), ("empty", BooleanType())]


def _records_of(kind, html):
    if kind == "quote":
        return [html_pages.quote_record(html)]
    if kind == "history":
        return html_pages.history_records(html)
    if kind == "board":
        return html_pages.board_records(html)
    return []


def _extractor(kind: str | None, passthrough: list[str], names: list[str], summary: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            kinds = pdf["kind"] if "kind" in pdf.columns else [kind] * len(pdf)
            for i, (html, k) in enumerate(zip(pdf["html"], kinds)):
                recs = _records_of(kind or k, html)
                keep = {c: pdf[c].iat[i] for c in passthrough}
                if summary:
                    if (kind or k) == "quote":
                        empty = not recs[0]["header"]
                    else:
                        empty = len(recs) == 0
                    errors = sum(1 for r in recs if r.get("error"))
                    rows.append({**keep, "records": len(recs), "errors": errors, "empty": bool(empty)})
                else:
                    for r in recs:
                        rows.append({**keep, **{n: r.get(n) for n in names}})
            out_names = ["records", "errors", "empty"] if summary else names
            yield pd.DataFrame(rows, columns=passthrough + out_names)
    return run


def _extract(routed: DataFrame, kind: str, fields, passthrough: list[str]) -> DataFrame:
    pages = routed.filter(F.col("kind") == kind).select(*passthrough, "html")
    names = [n for n, _ in fields]
    schema = _out_schema(pages, passthrough, fields)
    return pages.mapInPandas(_extractor(kind, passthrough, names, False), schema)


def extract_quotes(routed: DataFrame, passthrough=("page_id", "instrument", "topic")) -> DataFrame:
    """One raw quote record per quote page: price, change, percentChange, datetime, error."""
    return _extract(routed, "quote", _QUOTE_FIELDS, list(passthrough))


def extract_history(routed: DataFrame, passthrough=("page_id", "instrument", "topic")) -> DataFrame:
    """One raw OHLCV record per history table row, with row_no, cell count and error."""
    return _extract(routed, "history", _HISTORY_FIELDS, list(passthrough))


def extract_board(routed: DataFrame, passthrough=("page_id",)) -> DataFrame:
    """One raw snapshot per index-board row, with row_no, cell count and error."""
    return _extract(routed, "board", _BOARD_FIELDS, list(passthrough))


def page_summary(routed: DataFrame) -> DataFrame:
    """Per page: records extracted, records with an error and whether the page was empty.

    A quote page is empty without its header block; history and board pages are
    empty without matching rows; pages of unknown urls have no records.
    """
    passthrough = ["page_id", "instrument", "kind"]
    pages = routed.select(*passthrough, "html")
    schema = _out_schema(pages, passthrough, _SUMMARY_FIELDS)
    return pages.mapInPandas(_extractor(None, passthrough, [], True), schema)


def ingest_report(routed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Outcome per feed (instrument, kind): pages, empty pages, records, errors and ok.

    Pages of unknown urls form one row with null instrument and kind, never ok.
    ``history``, rows that were already extracted from the history pages, spares
    parsing any page: the report then covers history feeds and unknown urls.
    """
    known = F.col("kind").isNotNull()
    if history is None:
        counts = page_summary(routed).select(
            "instrument", "kind", F.lit(1).alias("pages"), (known & F.col("empty")).cast("int").alias("empty_pages"),
            F.when(known, F.col("records")).otherwise(0).alias("records"),
            F.when(known, F.col("errors")).otherwise(0).alias("errors"))
    else:
        # A page counts as empty until its first row turns up.
        counts = routed.filter(~known | (F.col("kind") == "history")).select(
            "instrument", "kind", F.lit(1).alias("pages"), known.cast("int").alias("empty_pages"),
            F.lit(0).alias("records"), F.lit(0).alias("errors"))
        counts = counts.unionByName(history.select(
            "instrument", F.lit("history").alias("kind"), F.lit(0).alias("pages"),
            (-(F.col("row_no") == 0).cast("int")).alias("empty_pages"), F.lit(1).alias("records"),
            (F.col("cells") < len(html_pages.HISTORY_FIELDS)).cast("int").alias("errors")))
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("pages", "empty_pages", "records", "errors")]
    return (counts.groupBy("instrument", "kind").agg(*sums)
            .withColumn("ok", known & (F.col("empty_pages") == 0) & (F.col("errors") == 0)))


def stamp_capture_date(pages: DataFrame, tz: str = "Asia/Ho_Chi_Minh", ts_col: str = "fetched_at") -> DataFrame:
    """Add ``date``, the capture day of ``ts_col`` in ``tz`` as ``yyyy-MM-dd``.

    Derived from the fetch time, so reruns agree; the machine clock plays no part.
    """
    return pages.withColumn("date", F.date_format(F.from_utc_timestamp(F.col(ts_col), tz), "yyyy-MM-dd"))
