"""Momentum groups, weighted volatility, store differences and the quote tape against plain loops."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from tickweave.operators import features, series
from tickweave.plans import analytics, messages


@pytest.fixture(scope="module")
def history(spark, sf001):
    bars = features.fluctuation_features(messages.merged_bars(spark, sf001, crawls=True))
    out = defaultdict(list)
    for r in bars.orderBy("instrument", "day").collect():
        out[r["instrument"]].append((r["day"], r["close"], r["ret"]))
    return out


def test_momentum_quintiles(spark, sf001, history):
    by_day = defaultdict(list)
    for name, rows in history.items():
        for i in range(20, len(rows) - 1):
            day, close, before = rows[i][0], rows[i][1], rows[i - 20][1]
            if before and rows[i + 1][2] is not None:
                by_day[day].append((float(close - before) / float(abs(before)), name, rows[i + 1][2]))
    groups = defaultdict(list)
    for day, members in by_day.items():
        members.sort()
        size, larger = divmod(len(members), 5)
        at = 0
        for group in range(1, 6) if len(members) >= 5 else ():
            end = at + size + (group <= larger)
            groups[day.year, group] += [x for _, _, x in members[at:end]]
            at = end
    found = {(r["year"], r["quintile"]): tuple(r)[2:] for r in analytics.momentum_quintiles(spark, sf001).collect()}
    assert found == {k: pytest.approx((len(v), sum(v) / len(v), sum(x > 0 for x in v) / len(v))) for k, v in groups.items()}


def test_weighted_volatility(spark, sf001, history):
    expected = {}
    for name, rows in history.items():
        variance = None
        for day, _, ret in rows:
            if ret is not None:
                variance = ret * ret if variance is None else 0.94 * variance + 0.06 * ret * ret
            if variance is not None:
                expected[name, day] = pytest.approx(math.sqrt(variance))
    found = analytics.ewma_volatility(spark, sf001).collect()
    assert {(r["instrument"], r["day"]): r["vol"] for r in found} == expected and len(found) == len(expected)


def test_difference_of_two_stores(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    schema = "instrument string, day date, open decimal(18,4), close decimal(18,4)"
    old = spark.createDataFrame([("a", days[0], None, Decimal(1)), ("a", days[1], Decimal(2), Decimal(2)),
                                 (None, days[2], None, None), ("a", days[3], None, Decimal(4))], schema)
    new = spark.createDataFrame([("a", days[0], None, Decimal(1)), ("a", days[1], None, Decimal(3)),
                                 (None, days[2], None, None), ("a", days[4], None, Decimal(5))], schema)

    def found(a, b):
        rows = series.difference(a, b, ["instrument", "day"], ["open", "close"]).collect()
        return {r["day"].day: (r["change"], r["fields"], r["old"] and r["old"]["close"], r["new"] and r["new"]["close"])
                for r in rows}
    assert found(old, new) == {2: ("changed", ["open", "close"], 2, 3), 4: ("removed", None, 4, None), 5: ("added", None, None, 5)}
    assert found(new, old) == {2: ("changed", ["open", "close"], 3, 2), 4: ("added", None, None, 4), 5: ("removed", None, 5, None)}


def test_quote_tape_has_stable_pages(spark, sf001, tmp_path):
    quotes = sorted((r["ts"], r["instrument"], r["price"]) for r in messages.latest_quote_per_tick(spark, sf001).collect())
    found = messages.quote_tape(spark, sf001, str(tmp_path / "tape"), page_rows=100).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(i + 1, i // 100 + 1, *q) for i, q in enumerate(quotes)]
    page = spark.read.parquet(f"{tmp_path}/tape/page=2")
    assert sorted(r["position"] for r in page.collect()) == list(range(101, 201))
