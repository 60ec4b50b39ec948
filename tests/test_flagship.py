"""Gold's daily returns from history pages against a plain-Python reading of the same rules."""

import datetime as dt
import decimal
import math
import os
import re

import pyarrow.parquet as pq

from tickweave.functions import pages as hp
from tickweave.plans import pages


def _number(text, group, dec):
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    s = re.sub(r"^\+", "", s)
    s = re.sub(r"%$", "", s)
    if s == "":
        return None
    pat = "-?[0-9]{1,3}(" + re.escape(group) + "[0-9]{3})*(" + re.escape(dec) + "[0-9]+)?"
    if not re.fullmatch(pat, s):
        return None
    plain = s.replace(group, "").replace(dec, ".")
    return decimal.Decimal(plain).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)


def _date(text, fmt):
    if not text:
        return None
    pattern = {"d/M/yyyy": "%d/%m/%Y", "M/d/yyyy": "%m/%d/%Y", "yyyy-MM-dd": "%Y-%m-%d"}[fmt]
    try:
        return dt.datetime.strptime(text.strip(), pattern).date()
    except ValueError:
        return None


def test_gold_daily_returns_match_plain_python(spark, sf01):
    feeds = pq.read_table(os.path.join(sf01, "feeds.parquet")).to_pylist()
    feed = next(f for f in feeds if f["instrument"] == "gold" and f["kind"] == "history")
    best = {}
    for p in pq.read_table(os.path.join(sf01, "captured_pages.parquet")).to_pylist():
        if p["url"] != feed["url"]:
            continue
        for r in hp.history_records(p["html"]):
            day = _date(r["date"], feed["date_format"])
            close = _number(r["last"], feed["group_sep"], feed["decimal_sep"])
            high = _number(r["high"], feed["group_sep"], feed["decimal_sep"])
            low = _number(r["low"], feed["group_sep"], feed["decimal_sep"])
            if day is None or close is None or (high is not None and low is not None and high < low):
                continue
            if day < dt.date(2015, 1, 1):
                continue
            key = (p["fetched_at"], p["page_id"], -r["row_no"])
            if day not in best or key > best[day][0]:
                best[day] = (key, close)
    days = sorted(best)
    closes = [best[d][1] for d in days]
    want = {}
    for i, d in enumerate(days):
        prev = closes[i - 1] if i else None
        ret = float(closes[i] - prev) / abs(float(prev)) if prev not in (None, 0) else None
        avg5 = sum(float(c) for c in closes[i - 4:i + 1]) / 5 if i >= 4 else None
        want[d] = (closes[i], ret, avg5)
    got = {r["day"]: (r["close"], r["ret"], r["avg5"]) for r in pages.gold_daily_returns(spark, sf01).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    for d, (c, ret, avg5) in want.items():
        gc, gr, ga = got[d]
        assert gc == c
        assert (gr is None and ret is None) or math.isclose(gr, ret, rel_tol=1e-9, abs_tol=1e-15)
        assert (ga is None and avg5 is None) or math.isclose(ga, avg5, rel_tol=1e-9)


def _volume(text):
    if text is None:
        return None, False
    s = text.strip(" \t\n\r\f\v")
    if s in ("", "-"):
        return None, False
    m = re.fullmatch(r"([0-9]+(\.[0-9]+)?)([KMB]?)", s)
    if not m:
        return None, True
    scale = {"": 1, "K": 10**3, "M": 10**6, "B": 10**9}[m.group(3)]
    v = (decimal.Decimal(m.group(1)) * scale).quantize(decimal.Decimal("1"), rounding=decimal.ROUND_HALF_UP)
    return int(v), False


def test_history_backfill_matches_plain_python(spark, sf01):
    feeds = {f["url"]: f for f in pq.read_table(os.path.join(sf01, "feeds.parquet")).to_pylist()
             if f["kind"] == "history"}
    best = {}
    for p in pq.read_table(os.path.join(sf01, "captured_pages.parquet")).to_pylist():
        feed = feeds.get(p["url"])
        if feed is None:
            continue
        g, d = feed["group_sep"], feed["decimal_sep"]
        for r in hp.history_records(p["html"]):
            if r["error"]:
                continue
            day = _date(r["date"], feed["date_format"])
            nums = {k: _number(r[src], g, d) for k, src in
                    (("close", "last"), ("open", "open"), ("high", "high"), ("low", "low"), ("pct", "percent"))}
            vol, vol_bad = _volume(r["volume"])
            bad = (r["date"] and r["date"].strip() and day is None) or vol_bad or any(
                r[src] is not None and r[src].strip(" \t\n\r\f\v") != "" and nums[k] is None
                for k, src in (("close", "last"), ("open", "open"), ("high", "high"), ("low", "low"),
                               ("pct", "percent")))
            if bad or day is None or nums["close"] is None:
                continue
            if nums["high"] is not None and nums["low"] is not None and nums["high"] < nums["low"]:
                continue
            if day < (feed["start_date"] or dt.date(2015, 1, 1)):
                continue
            key = (p["fetched_at"], p["page_id"], -r["row_no"])
            k = (feed["instrument"], day)
            if k not in best or key > best[k][0]:
                best[k] = (key, nums["close"], vol)
    got = {(r["instrument"], r["day"]): (r["close"], r["volume"])
           for r in pages.history_backfill(spark, sf01).collect()}
    assert got.keys() == best.keys()
    for k, (_, close, vol) in best.items():
        assert got[k] == (close, vol)
