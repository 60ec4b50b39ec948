"""First-arrival deduplication against a brute-force reading of the same rule."""

import datetime as dt
import random

from tickweave.operators import series

T0 = dt.datetime(2024, 1, 2, 0, 0, 0)


def brute(rows, delay):
    arrivals = sorted({(r[3], r[4]) for r in rows})
    prior = {}
    for key in arrivals:
        earlier = [r[1] for r in rows if (r[3], r[4]) < key]
        prior[key] = max(earlier) if earlier else None
    first = {}
    for r in sorted(rows, key=lambda r: (r[3], r[4], r[2])):
        first.setdefault((r[0], r[1]), r)
    kept = set()
    for k, r in first.items():
        p = prior[(r[3], r[4])]
        if p is None or r[1] >= p - dt.timedelta(seconds=delay):
            kept.add((r[0], r[1], r[3], r[4]))
    return kept


def make_rows():
    """Quotes made up for the test: steady arrivals, some far behind, redeliveries and stored copies."""
    rng = random.Random(3)
    rows = []
    seq = 0
    for i in range(300):
        arrival = T0 + dt.timedelta(seconds=20 * i)
        inst = rng.choice(["gold", "oil", "dxy"])
        if rng.random() < 0.1:
            ts = arrival - dt.timedelta(hours=rng.choice([2, 3]))      # far behind: late
        else:
            ts = arrival - dt.timedelta(seconds=rng.randint(0, 30))
        seq += 1
        rows.append((inst, ts, float(rng.randint(1, 9)), arrival, seq))
        if rng.random() < 0.15:                                         # redelivered later
            rows.append((inst, ts, rows[-1][2], arrival + dt.timedelta(seconds=90), seq + 1000))
        if rng.random() < 0.05:                                         # stored twice
            rows.append(rows[-1])
    # two arrivals with the same broker time and offset on different instruments (a tie)
    rows.append(("gold", T0 + dt.timedelta(seconds=5000), 1.0, T0 + dt.timedelta(seconds=5001), 77777))
    rows.append(("oil", T0 + dt.timedelta(seconds=5002), 1.0, T0 + dt.timedelta(seconds=5001), 77777))
    return rows


def test_first_arrival_dedup_matches_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "instrument string, ts timestamp, price double, seen_at timestamp, seq long")
    df = df.withColumn("change", df.price).withColumn("pct", df.price)
    out = series.first_arrival_dedup(df, 3600).filter("kept").collect()
    got = {(r["instrument"], r["ts"], r["seen_at"], r["seq"]) for r in out}
    assert got == brute(rows, 3600)
    assert len(got) < len({(r[0], r[1]) for r in rows})


def test_activity_sessions_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for inst in ("gold", "oil"):
        t = T0
        for _ in range(200):
            t = t + dt.timedelta(seconds=rng.choice([30, 200, 599, 600, 601, 4000]))
            rows.append((inst, t, float(rng.randint(1, 50))))
    df = spark.createDataFrame(rows, "instrument string, ts timestamp, price double")
    got = {(r["instrument"], r["session_start"], r["session_end"], r["quotes"], r["first_price"], r["last_price"])
           for r in series.activity_sessions(df, 600).collect()}
    want = set()
    for inst in ("gold", "oil"):
        qs = sorted((r for r in rows if r[0] == inst), key=lambda r: r[1])
        cur = [qs[0]]
        for q in qs[1:]:
            if (q[1] - cur[-1][1]).total_seconds() > 600:
                want.add((inst, cur[0][1], cur[-1][1], len(cur), cur[0][2], cur[-1][2]))
                cur = [q]
            else:
                cur.append(q)
        want.add((inst, cur[0][1], cur[-1][1], len(cur), cur[0][2], cur[-1][2]))
    assert got == want
