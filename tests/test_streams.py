"""The clean-quote stream, run in several micro-batches with a restart, equals the batch jobs."""

import datetime as dt
import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tickweave.plans import messages
from tickweave.sources import tables

BASE = dt.datetime(2024, 1, 3, 12)


def _split_messages(base, folder, parts):
    """Write the messages in arrival order as ``parts`` files, cut where the broker time changes."""
    t = pq.read_table(os.path.join(base, "messages.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[("timestamp", "ascending"), ("offset", "ascending")]))
    ts = t.column("timestamp").to_pylist()
    n = t.num_rows
    cuts = [0]
    for k in range(1, parts):
        i = n * k // parts
        while i < n and ts[i] == ts[i - 1]:
            i += 1
        cuts.append(i)
    cuts.append(n)
    paths = []
    for k in range(parts):
        p = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(t.slice(cuts[k], cuts[k + 1] - cuts[k]), p)
        os.utime(p, (1_700_000_000 + k, 1_700_000_000 + k))
        paths.append(p)
    return paths


def _messages(spark, rows):
    """Made-up quotes of gold: (minute of arrival, minute of the quote, offset)."""
    return spark.createDataFrame(
        [("gold-data", 0, offset, BASE + dt.timedelta(minutes=seen), "k",
          '{"price": "1.5", "datetime": "%s"}' % (BASE + dt.timedelta(minutes=at)).strftime("%Y-%m-%dT%H:%M:%SZ"))
         for seen, at, offset in rows], tables.SCHEMAS["messages"])


def _gold(spark):
    return spark.createDataFrame([("u", "gold", "quote", "gold-data", "gold.json", None, ".", ",", None)],
                                 tables.SCHEMAS["feeds"])


def test_bars_and_quotes_share_one_scan_of_the_messages(spark, tmp_path):
    _messages(spark, [(0, 0, 0), (1, 1, 1)]).write.parquet(f"{tmp_path}/messages.parquet")
    _gold(spark).write.parquet(f"{tmp_path}/feeds.parquet")
    bars, quotes = messages.latest_bars_and_quotes(spark, str(tmp_path))
    assert bars.count() == 0 and quotes.count() == 2
    assert not bars.inputFiles() and not quotes.inputFiles()  # both read the stored captures
