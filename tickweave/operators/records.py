"""Topic messages and raw records: encode, decode, type and validate.

Raw records keep every field as the string the site displayed.  Typing applies
the feed's separators and date pattern with column expressions (no Python), and
keeps records that do not parse, marked with an ``error`` code, so that nothing
disappears silently.  Validation adds the first applicable rejection ``reason``.

Messages are matched to feeds by exact topic through a broadcast of the small
feeds table, so decoding never shuffles the (large, skewed) message table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.functions import parsing

# Field names of the wire records, as the collectors write them.
QUOTE_FIELDS = ("price", "change", "percentChange", "datetime")
HISTORY_FIELDS = ("date", "last", "open", "high", "low", "volume", "percent")
BOARD_FIELDS = ("indice", "last", "high", "low", "change", "percent", "date", "time")
ALL_FIELDS = ("price", "change", "percentChange", "datetime", "date", "last", "open", "high", "low",
              "volume", "percent", "indice", "time")

PAYLOAD_SCHEMA = ", ".join(f"`{f}` string" for f in ALL_FIELDS)

FEED_FORMAT_COLUMNS = ("decimal_sep", "group_sep", "date_format")
REJECTED_COLUMNS = ("topic", "partition", "offset", "seen_at", "instrument", "kind", "reason")


def kind_json(kind: Column, col=F.col) -> Column:
    """JSON text of a record's raw fields for its kind; null fields are omitted."""
    q = F.to_json(F.struct(*[col(n).alias(n) for n in QUOTE_FIELDS]))
    h = F.to_json(F.struct(*[col(n).alias(n) for n in HISTORY_FIELDS]))
    return F.when(kind == "quote", q).when(kind == "history", h)


def encode_messages(raw: DataFrame) -> DataFrame:
    """Add ``key`` and ``value`` to raw quote and history records.

    ``raw`` has ``kind``, ``topic`` and the raw fields of its kind.  The key is
    the quote's ``datetime`` or the bar's ``date``; the value holds exactly the
    raw fields of the kind, absent ones omitted and empty strings kept.
    """
    missing = [F.lit(None).cast("string").alias(n) for n in QUOTE_FIELDS + HISTORY_FIELDS if n not in raw.columns]
    raw = raw.select("*", *missing)
    key = F.when(F.col("kind") == "quote", F.col("datetime")).when(F.col("kind") == "history", F.col("date"))
    return raw.withColumn("key", key).withColumn("value", kind_json(F.col("kind")))


def is_json_object(c: Column) -> Column:
    """True when ``c`` is valid JSON text holding an object."""
    return parsing.is_json(c, "{")


def decode(messages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Messages with their feed and raw fields.

    Adds ``instrument``, ``kind`` and the feed's formats from an exact topic match
    (never from the topic's spelling), ``error`` (``unknown_topic`` without a feed,
    ``bad_json`` when the value is not a JSON object), the raw fields of the
    message's kind, and ``seen_at``/``seq`` (broker time and offset), the arrival
    order.  One output row per input row.
    """
    f = (feeds.filter(F.col("topic").isNotNull())
         .select("topic", "instrument", "kind", *FEED_FORMAT_COLUMNS))
    m = messages.join(f, on="topic", how="left")
    error = (F.when(F.col("kind").isNull(), F.lit("unknown_topic"))
             .when(~is_json_object(F.col("value")), F.lit("bad_json")))
    m = m.select("*", error.alias("error"))
    # Parse each value once; the fields are read from the parsed struct afterwards.
    m = m.select("*", F.when(F.col("error").isNull(), F.from_json(F.col("value"), PAYLOAD_SCHEMA)).alias("_p"))
    fields = []
    for n in ALL_FIELDS:
        in_kind = ((F.col("kind") == "quote") & F.lit(n in QUOTE_FIELDS)) | (
            (F.col("kind") == "history") & F.lit(n in HISTORY_FIELDS))
        fields.append(F.when(in_kind, F.col("_p")[n]).alias(n))
    keep = [c for c in m.columns if c != "_p"]
    return m.select(*keep, *fields, F.col("timestamp").alias("seen_at"), F.col("offset").alias("seq"))


def decode_messages(messages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Decoded messages as records: topic, partition, offset, instrument, kind, fields_json, error."""
    d = decode(messages, feeds)
    fields_json = F.when(F.col("error").isNull(), kind_json(F.col("kind")))
    return d.select("topic", "partition", "offset", "instrument", "kind", fields_json.alias("fields_json"),
                    "error")


def type_quotes(raw: DataFrame, group_sep=None, decimal_sep=None) -> DataFrame:
    """Type raw quote fields into ``ts`` (timestamp) and ``price``, ``change``, ``pct`` (decimal(18,4)).

    Separators come from the ``group_sep``/``decimal_sep`` columns unless given.
    ``error`` is ``bad_number`` or ``bad_time`` for the first failing field in the
    order price, change, pct, ts; an earlier ``error`` is kept.  The raw number
    strings are replaced by the typed values; ``datetime`` stays.
    """
    fields = [parsing.number("price"), parsing.number("change"), parsing.number("pct", "percentChange"),
              parsing.timestamp("ts", "datetime")]
    keep = [c for c in raw.columns if c not in ("price", "change", "percentChange", "error", "ts", "pct")]
    return parsing.type_fields(raw, fields, keep, group_sep, decimal_sep)


def _bar_fields() -> list[parsing.Field]:
    def bare(name: str, source: str | None = None) -> parsing.Field:
        return parsing.number(name, source, brackets=False)

    return [parsing.date("day", "date"), bare("close", "last"), bare("open"), bare("high"), bare("low"),
            parsing.volume("volume"), bare("pct", "percent")]


def type_bars(raw: DataFrame, date_format=None, group_sep=None, decimal_sep=None) -> DataFrame:
    """Type raw history fields into ``day, open, high, low, close, volume, pct``.

    Uses the feed's separators and ``date_format`` columns unless fixed values
    are given.  ``error`` is ``bad_date`` or ``bad_number`` for the first failing
    field in the record order date, last, open, high, low, volume, percent.
    """
    fields = _bar_fields()
    out = {f.name for f in fields}
    keep = [c for c in raw.columns if c not in set(HISTORY_FIELDS) | out | {"error"}]
    return parsing.type_fields(raw, fields, keep, group_sep, decimal_sep, date_format)


def bar_reason() -> Column:
    """First rejection reason of a typed bar, null when valid."""
    return (F.when(F.col("error").isNotNull(), F.col("error"))
            .when(F.col("day").isNull(), F.lit("missing_key"))
            .when(F.col("close").isNull(), F.lit("missing_price"))
            .when(F.col("high") < F.col("low"), F.lit("high_below_low")))


def quote_reason() -> Column:
    """First rejection reason of a typed quote, null when valid."""
    return (F.when(F.col("error").isNotNull(), F.col("error"))
            .when(F.col("ts").isNull(), F.lit("missing_key"))
            .when(F.col("price").isNull(), F.lit("missing_price")))


def with_reason(typed: DataFrame, reason: Column) -> DataFrame:
    return typed.withColumn("reason", reason)


def split_valid(typed: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split typed rows into ``(valid, rejected)`` by a reason expression."""
    t = with_reason(typed, reason)
    return t.filter(F.col("reason").isNull()), t.filter(F.col("reason").isNotNull())


def typed_messages(decoded: DataFrame) -> DataFrame:
    """Quote and history messages typed together, with the first rejection ``reason`` of each, and undecodable ones.

    A row holds the fields of its own kind: price, change, q_pct and ts, or day, close, open, high, low, volume and pct.
    """
    d = decoded.filter(F.col("kind").isin("quote", "history") | F.col("error").isNotNull())
    fields = [parsing.number("price"), parsing.number("change"), parsing.number("q_pct", "percentChange"),
              parsing.timestamp("ts", "datetime"), *_bar_fields()]
    keep = [*REJECTED_COLUMNS[:-1], "seq"]
    t = parsing.type_fields(d.select(*keep, *FEED_FORMAT_COLUMNS, "error", *QUOTE_FIELDS, *HISTORY_FIELDS), fields, keep)
    return with_reason(t, F.when(F.col("kind") == "quote", quote_reason()).otherwise(bar_reason()))


def typed_quote_messages(decoded: DataFrame) -> DataFrame:
    """Typed quotes of decoded messages on quote feeds whose value is a JSON object."""
    return type_quotes(decoded.filter((F.col("kind") == "quote") & F.col("error").isNull()))


def typed_history_messages(decoded: DataFrame) -> DataFrame:
    """Typed bars of decoded messages on history feeds whose value is a JSON object."""
    return type_bars(decoded.filter((F.col("kind") == "history") & F.col("error").isNull()))
