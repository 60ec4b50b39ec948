"""Extraction of quotes, history rows and board rows from small pages built here.

The pages are made up for the test; they imitate the market site's markup with
the odd cases captured pages show: hidden duplicates, comments and entities
inside values, non-breaking spaces, short rows, missing attributes.
"""

import datetime as dt

from tickweave.functions import pages as hp
from tickweave.operators import pages as ops
from tickweave.plans import pages as plans
from tickweave.sources import tables

QUOTE = """<html><body><div data-test="instrument-price-last">7.94</div>
<div data-test="instrument-header-details"><div>
<div data-test="instrument-price-last" style="display: none">1.00</div>
<div data-test="instrument-price-last">2,050<!-- x -->.40</div></div>
<span data-test="instrument-price-change-percent">(<!-- -->-0.13%<!-- -->)</span>
<span data-test="instrument-price-change">&#43;12.30&nbsp;</span>
<time data-test="trading-time-label" datetime="2024-03-25T13:27:31.154Z">13:27:31</time></div></body></html>"""

QUOTE_NO_TIME = """<div data-test="instrument-header-details"><div data-test="instrument-price-last">1</div>
<span data-test="instrument-price-change">+1</span><time data-test="trading-time-label">x</time></div>"""

QUOTE_NO_PERCENT = """<div data-test="instrument-header-details"><div data-test="instrument-price-last">1</div>
<span data-test="instrument-price-change">+1</span>
<span data-test="instrument-price-change-percent-x">(1%)</span></div>"""

HISTORY = """<table><tbody>
<tr class="historical-data-v2_price__atUfP"><td>02/01/2024</td><td>2,050.40</td><td>2,040.00</td><td>2,060.10
</td><td>2,030.00</td><td>182.35K</td><td>+0.52%</td><td>extra</td></tr>
<tr class="historical-data-v2_price__atUfP"><td>01/01/2024</td><td>1</td><td>2</td><td>3</td><td>4</td><td>-</td></tr>
<tr><td>summary</td></tr>
<tr class="historical-data-v2_price__atUfP other"><td>29/12/2023<td>1<td>1<td>1<td>1<td><td>0.00%</tr>
</tbody></table>"""

BOARD = """<table><tbody class="datatable-v2_body__8TXQk">
<tr><td></td><td><a href="/indices/us-spx-500" title="S&amp;P 500">S&P</a></td><td>5,000.10</td><td>5,010.00</td>
<td>4,990.00</td><td>+10.00</td><td>+0.20%</td><td><time datetime="2024-01-02T21:00:00Z">21:00</time></td></tr>
<tr><td></td><td><a href="/other/x" title="Nope">x</a></td><td>1</td><td>1</td><td>1</td><td>1</td><td>1%</td>
<td><time datetime="2024-01-02T21:00:00Z">x</time></td></tr>
<tr><td></td><td><a href="/indices/dji" title="Dow">Dow</a></td><td>1</td><td>1</td><td>1</td><td>1</td><td>1%</td>
<td><time>21:00</time></td></tr>
</tbody></table>"""


def test_quote_uses_header_block_and_visible_text():
    r = hp.quote_record(QUOTE)
    assert r["price"] == "2,050.40"
    assert r["change"] == "+12.30"
    assert r["percentChange"] == "(-0.13%)"
    assert r["datetime"] == "2024-03-25T13:27:31.154Z"
    assert r["error"] is None


def test_quote_without_time_attribute_is_not_an_error():
    r = hp.quote_record(QUOTE_NO_TIME)
    assert r["datetime"] is None and r["error"] == "missing_element"  # percent is missing too


def test_quote_attribute_match_is_exact():
    r = hp.quote_record(QUOTE_NO_PERCENT)
    assert r["percentChange"] is None and r["error"] == "missing_element"


def test_no_header_block():
    r = hp.quote_record("<html><body>truncated <div")
    assert not r["header"] and r["error"] == "missing_element"


def test_history_rows_positions_and_short_rows():
    rows = hp.history_records(HISTORY)
    assert [r["row_no"] for r in rows] == [0, 1, 2]
    assert rows[0]["date"] == "02/01/2024" and rows[0]["high"] == "2,060.10" and rows[0]["percent"] == "+0.52%"
    assert rows[0]["error"] is None
    assert rows[1]["error"] == "short_row" and rows[1]["percent"] is None
    assert rows[2]["date"] == "29/12/2023" and rows[2]["volume"] == "" and rows[2]["error"] is None


def test_board_rows():
    rows = hp.board_records(BOARD)
    assert rows[0]["indice"] == "S&P 500" and rows[0]["last"] == "5,000.10" and rows[0]["error"] is None
    assert rows[1]["indice"] is None and rows[1]["error"] == "missing_element"
    assert rows[2]["time"] is None and rows[2]["error"] is None  # all cells are there, only the attribute is not


def test_board_snapshots_need_a_time(spark, tmp_path):
    feed = ("https://x.test/board", None, "board", None, "securities.json", None, ".", ",", "yyyy-MM-dd")
    whole = BOARD.replace("<time>21:00</time>", '<time datetime="2024-03-25T20:59:58Z">20:59</time>')
    seen = dt.datetime(2024, 3, 25, 18, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, rows in (("feeds", [feed]), ("captured_pages", [(1, feed[0], BOARD, seen), (2, feed[0], whole, seen)]),
                       ("instruments", [("spx", "S&P 500", "index", "USD", "points", "America/New_York")])):
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r["page_id"], r["row_no"]): r for r in plans.board_capture(spark, str(tmp_path)).collect()}
    assert set(found) == {(1, 0), (2, 0), (2, 2)}
    first = found[1, 0]
    assert (first["instrument"], str(first["price"])) == ("spx", "5000.1000")
    assert first["capture_day"] == dt.date(2024, 3, 26)  # past midnight where the board is read


def test_routed_extraction_and_report(spark):
    pages = spark.createDataFrame(
        [(1, "https://x.test/gold", QUOTE), (2, "https://x.test/gold-history", HISTORY),
         (3, "https://x.test/gold/", QUOTE), (4, "https://x.test/gold-history", "<table></table>"),
         (5, "https://x.test/board", BOARD)], "page_id long, url string, html string")
    feeds = spark.createDataFrame(
        [("https://x.test/gold", "gold", "quote", "gold-data", "gold.json", None, ".", ",", None),
         ("https://x.test/gold-history", "gold", "history", "gold-history-data", "gold.json", None, ".", ",",
          "d/M/yyyy"),
         ("https://x.test/board", None, "board", None, "securities.json", None, ".", ",", "yyyy-MM-dd")],
        "url string, instrument string, kind string, topic string, file string, start_date date, "
        "decimal_sep string, group_sep string, date_format string")
    routed = ops.route_pages(pages, feeds)
    assert routed.count() == 5
    assert ops.extract_quotes(routed).count() == 1
    assert ops.extract_history(routed).count() == 3
    assert ops.extract_board(routed).count() == 3
    rep = {(r["instrument"], r["kind"]): r for r in ops.ingest_report(routed).collect()}
    assert rep[("gold", "history")]["pages"] == 2 and rep[("gold", "history")]["empty_pages"] == 1
    assert rep[("gold", "history")]["errors"] == 1 and not rep[("gold", "history")]["ok"]
    assert rep[(None, None)]["pages"] == 1 and rep[(None, None)]["records"] == 0
    assert rep[("gold", "quote")]["ok"]
    reused = {(r["instrument"], r["kind"]): r for r in ops.ingest_report(routed, ops.extract_history(routed)).collect()}
    assert reused == {k: r for k, r in rep.items() if k[1] in ("history", None)}
