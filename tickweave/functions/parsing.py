"""Column expressions that type the raw strings of captured records.

Everything stays inside Spark's code generation: regular expressions, ``translate``
and ``try_`` casts, no Python.  A field's value is null for absent or empty text;
the field fails only when present, non-empty text does not have the expected shape.

Typing runs in stages, each a projection over the columns of the one before
(trimmed text, number bodies, then separators replaced, then values, then the error code).  No
stage repeats the expressions of an earlier one, so each regular expression runs
once per field and row, and a final generator keeps later filters from copying the
typing expressions below it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE = "decimal(18,4)"

# Placeholders substituted for a feed's group and decimal separators before the
# shape check; raw text holding them is rejected.
_G = "\u0001"
_D = "\u0002"
_ASCII_WS = " \t\n\r\f\u000B"
_NUMBER_SHAPE = f"^-?[0-9]{{1,3}}({_G}[0-9]{{3}})*({_D}[0-9]+)?$"
_VOLUME_SHAPE = "^([0-9]+(\\.[0-9]+)?)([KMB]?)$"

# ISO 8601 with a date part, a time and a zone (Z or an offset).
ISO_TIMESTAMP = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?"
                 "(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")

# Date patterns the feeds use.  A literal pattern lets Spark build its parser once
# per task; any other pattern in the data is still honoured, parsed row by row.
KNOWN_DATE_FORMATS = ("d/M/yyyy", "M/d/yyyy", "yyyy-MM-dd")


def ascii_trim(c: Column) -> Column:
    """Trim ASCII white space only; a non-breaking space is kept (and so rejected later)."""
    return F.btrim(c, F.lit(_ASCII_WS))


def number_body(s: Column, brackets: bool = True) -> Column:
    """Trimmed text without surrounding brackets (if allowed), a leading '+' and a trailing '%'.

    Brackets never mean negative.
    """
    if brackets:
        s = F.when(s.startswith("("), F.regexp_replace(s, "^\\((.*)\\)$", "$1")).otherwise(s)
    return F.regexp_replace(s, "^\\+|%$", "")


@dataclass(frozen=True)
class Field:
    """One raw text column to type: ``kind`` is number, volume, timestamp or date."""

    name: str
    source: str
    kind: str
    code: str
    brackets: bool = True

    @property
    def text(self) -> str:
        return f"_s_{self.name}"

    @property
    def mark(self) -> str:
        return f"_t_{self.name}"


def number(name: str, source: str | None = None, brackets: bool = True) -> Field:
    return Field(name, source or name, "number", "bad_number", brackets)


def volume(name: str, source: str | None = None) -> Field:
    return Field(name, source or name, "volume", "bad_number")


def timestamp(name: str, source: str | None = None, code: str = "bad_time") -> Field:
    return Field(name, source or name, "timestamp", code)


def date(name: str, source: str | None = None) -> Field:
    return Field(name, source or name, "date", "bad_date")


def _clean(f: Field) -> Column:
    s = F.col(f.text)
    # Signs alone are not empty text: they leave an empty body, which fails the shape check.
    return F.when(s != "", number_body(s, f.brackets) if f.kind == "number" else s).alias(f.text)


def _marked(f: Field, group_sep: Column, decimal_sep: Column) -> list[Column]:
    s = F.col(f.text)
    if f.kind == "number":
        seps = F.concat(group_sep, decimal_sep)
        clash = s.contains(_G) | s.contains(_D)
        marked = F.call_function("translate", s, seps, F.lit(_G + _D))
        return [F.when(~clash, marked).alias(f.mark)]
    if f.kind == "volume":
        return [F.regexp_extract(s, _VOLUME_SHAPE, 1).alias(f.mark + "_m"),
                F.regexp_extract(s, _VOLUME_SHAPE, 3).alias(f.mark + "_u")]
    return []


def _date_value(s: Column, fmt) -> Column:
    if isinstance(fmt, str):
        return F.try_to_date(s, fmt)
    parsed = None
    for known in KNOWN_DATE_FORMATS:
        branch = F.try_to_date(s, known)
        parsed = F.when(fmt == known, branch) if parsed is None else parsed.when(fmt == known, branch)
    return parsed.otherwise(F.call_function("try_to_date", s, fmt))


def _value(f: Field, date_format) -> Column:
    s = F.col(f.text)
    if f.kind == "number":
        t = F.col(f.mark)
        plain = F.translate(t, _D + _G, ".")
        return F.when(t.rlike(_NUMBER_SHAPE), plain.try_cast(PRICE)).alias(f.name)
    if f.kind == "volume":
        m, unit = F.col(f.mark + "_m"), F.col(f.mark + "_u")
        scale = (F.when(unit == "K", F.lit(1000)).when(unit == "M", F.lit(1000000))
                 .when(unit == "B", F.lit(1000000000)).otherwise(F.lit(1)))
        num = m.try_cast("decimal(30,6)")
        value = F.round(num * scale.cast("decimal(10,0)"), 0).try_cast("bigint")
        return F.when((s != "-") & (m != ""), value).alias(f.name)
    if f.kind == "timestamp":
        return F.when(s.rlike(ISO_TIMESTAMP), F.translate(s, ",", ".").try_cast("timestamp")).alias(f.name)
    return _date_value(s, date_format).alias(f.name)


def is_json(c: Column, opening: str) -> Column:
    """True when ``c`` is one JSON value that opens with ``opening`` (``{`` or ``[``), with nothing behind it.

    JSON functions stop at the end of the first value.  As a member of an object, followed by another, the text must end
    there too: anything left over breaks the object or changes its keys.
    """
    keys = F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit(',"w":0}')))
    return F.coalesce(F.ltrim(F.translate(c, "\t\r\n", "   ")).startswith(opening) & (keys == F.array(F.lit("v"), F.lit("w"))),
                      F.lit(False))


def iso_timestamp(c: Column) -> Column:
    """ISO 8601 text with a date part and a zone as a timestamp, else null."""
    s = ascii_trim(c)
    return F.when(s.rlike(ISO_TIMESTAMP), F.translate(s, ",", ".").try_cast("timestamp"))


def _failed(f: Field) -> Column:
    present = F.col(f.text).isNotNull()
    if f.kind == "volume":
        present = present & (F.col(f.text) != "-")
    return present & F.col(f.name).isNull()


def first_error(*checks: tuple[Column, str]) -> Column:
    """The code of the first failing check, else null."""
    out = None
    for bad, code in checks:
        out = F.when(bad, F.lit(code)) if out is None else out.when(bad, F.lit(code))
    return out.otherwise(F.lit(None).cast("string"))


def evaluate_once(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """Select ``keep`` and the aliased ``computed`` columns behind a generator.

    Catalyst pushes a later filter on a computed column below a projection by
    substituting its expression, which runs the expression again inside the
    filter.  Generating the computed values as the fields of a one-element array
    of structs keeps them in a generator, which a filter on generated columns
    cannot pass.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def type_fields(df: DataFrame, fields: list[Field], keep: list[str], group_sep=None, decimal_sep=None,
                date_format=None, prior_error: str | None = "error") -> DataFrame:
    """Typed ``fields`` of ``df`` with ``keep`` columns and an ``error`` code.

    ``group_sep``, ``decimal_sep`` and ``date_format`` are literals or, when
    None, the columns of those names.  ``error`` is an earlier error if the
    column ``prior_error`` holds one, else the code of the first failing field.
    """
    g = F.col("group_sep") if group_sep is None else F.lit(group_sep)
    d = F.col("decimal_sep") if decimal_sep is None else F.lit(decimal_sep)
    fmt = F.col("date_format") if date_format is None else date_format
    prior = [prior_error] if prior_error and prior_error in df.columns else []
    fmt_cols = [c for c in ("group_sep", "decimal_sep", "date_format") if c in df.columns and c not in keep]
    carry = keep + [c for c in prior if c not in keep] + fmt_cols
    trimmed = df.select(*carry, *[ascii_trim(F.col(f.source)).alias(f.text) for f in fields])
    s1 = trimmed.select(*carry, *[_clean(f) for f in fields])
    texts = [f.text for f in fields]
    s2 = s1.select(*carry, *texts, *[c for f in fields for c in _marked(f, g, d)])
    s3 = s2.select(*keep, *prior, *texts, *[_value(f, fmt) for f in fields])
    err = first_error(*[(_failed(f), f.code) for f in fields])
    if prior:
        err = F.coalesce(F.col(prior[0]), err)
    out_keep = [c for c in keep if c not in ("error",)]
    return evaluate_once(s3, out_keep, [F.col(f.name) for f in fields] + [err.alias("error")])
