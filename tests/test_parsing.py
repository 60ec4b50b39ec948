"""What counts as a number, as JSON and as a table; all inputs are made up."""

import pytest
from pyspark.sql import functions as F

from tickweave.functions import parsing
from tickweave.operators import records
from tickweave.sources import  tables


@pytest.mark.parametrize("text, opening, expected", [
    ('{"a":1}', "{", True), (' {"a":{"b":[1]}} ', "{", True), ("{}", "{", True), ('{"a":1} xyz', "{", False),
    ('{"a":1},{"b":2}', "{", False), ('{"a":1},"b":2', "{", False), ('{"a":1}}', "{", False), ('{"a":1', "{", False),
    ('{"a":"x', "{", False), ("[1]", "{", False), ("", "{", False), (None, "{", False), ("null", "{", False),
    ('[{"p":"1"}]', "[", True), ('[{"p":"1"}] xyz', "[", False), ('[{"p":"1"}, {"p"', "[", False), ("[]", "[", True)])
def test_json_ends_where_the_text_ends(spark, text, opening, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parsing.is_json(F.col("t"), opening)).first()[0] is expected


@pytest.mark.parametrize("value, price", [
    ('{"price":"1"}', "1"), (' {"price":"1"}\n', "1"), ('{"price":7}', "7"), ('{"price":{"a":1}}', '{"a":1}')])
def test_message_fields_are_read(spark, value, price):
    assert decoded(spark, value) == (None, price)


@pytest.mark.parametrize("value", [
    '{"price":"1"', '{"price":"1"} xyz', '{"price":"1"}]', '{"price":"1"}] xyz', '{"price":"1"},{"price":"2"}', '{"price":"1"},',
    '[{"price":"1"}]', '"price"', "5", "null", "", " ", "{},{}]", "]", None])
def test_a_value_that_is_no_single_object_is_bad(spark, value):
    assert decoded(spark, value) == ("bad_json", None)


def decoded(spark, value):
    feeds = spark.createDataFrame([("t", "gold", "quote", ".", ",", None)],
                                  "topic string, instrument string, kind string, decimal_sep string, group_sep string, date_format string")
    m = spark.createDataFrame([("t", value)], "topic string, value string").selectExpr(
        "*", "timestamp'2024-01-02' as timestamp", "1L as offset")
    return tuple(records.decode(m, feeds).select("error", "price").first())


@pytest.mark.parametrize("percent, value, error", [
    ("+0.60%", 0.6, None), ("(+0.60%)", None, "bad_number"), ("+", None, "bad_number"), ("%", None, "bad_number"),
    ("", None, None), (" ", None, None), (None, None, None)])
def test_history_percent(spark, percent, value, error):
    raw = {"date": "2024-01-02", "last": "1", "open": "1", "high": "1", "low": "1", "volume": "", "percent": percent}
    df = spark.createDataFrame([tuple(raw.values())], ", ".join(f"{c} string" for c in raw))
    row = records.type_bars(df, "yyyy-MM-dd", ",", ".").first()
    assert (row["pct"] if row["pct"] is None else float(row["pct"]), row["error"]) == (value, error)


def test_a_table_without_a_declared_column_fails(spark, tmp_path):
    spark.createDataFrame([(1, "u", "h")], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "captured_pages.parquet"))
    with pytest.raises(ValueError, match="fetched_at"):
        tables.read(spark, str(tmp_path), "captured_pages")


@pytest.mark.parametrize("text, value, error", [
    (" \t+1,234.50 \n", "1234.5000", None), ("(-0.27%)", "-0.2700", None), ("(+0.02%)", "0.0200", None), ("+5%", "5.0000", None),
    ("++5", None, "bad_number"), ("5%%", None, "bad_number"), ("(5", None, "bad_number"), ("( 5 )", None, "bad_number"),
    ("+%", None, "bad_number"), ("()", None, "bad_number"), ("\u00a05", None, "bad_number"), ("1\u0001234", None, "bad_number"),
    ("12,34", None, "bad_number"), (" \r\f\u000b", None, None)])
def test_number_text(spark, text, value, error):
    df = spark.createDataFrame([(text,)], "v string")
    row = parsing.type_fields(df, [parsing.number("n", "v")], ["v"], ",", ".").first()
    assert (None if row["n"] is None else str(row["n"]), row["error"]) == (value, error)
