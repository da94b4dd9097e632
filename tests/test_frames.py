"""Skew-proof row picking and group ranking against brute-force answers."""

import random

from pyspark.sql import functions as F

from fleetlens.functions.frames import first_per_key
from fleetlens.operators.keyed_copy import ranked_within


def test_first_per_key_matches_sorted_pick(spark):
    rnd = random.Random(7)
    # One hot key holds most rows; nulls and case variants of keys included.
    rows = [("HOT" if i % 3 else rnd.choice(["a", "A", "b", None]),
             rnd.choice([None, 1, 2, 3]), rnd.choice([None, "x", "y"]), i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, p int, q string, i int").repartition(7)
    got = {(r.k or "").lower(): tuple(r) for r in
           first_per_key(df, [F.lower(F.coalesce("k", F.lit("")))], ["p", "q"]).collect()}

    def nulls_last(v):
        return (v is None, v if v is not None else 0)

    want = {}
    for r in sorted(rows, key=lambda t: (nulls_last(t[1]), (t[2] is None, t[2] or ""), t[0] is None, t[0] or "", t[3])):
        want.setdefault((r[0] or "").lower(), r)
    assert got == want


def test_ranked_within_matches_enumeration(spark):
    rnd = random.Random(11)
    # A third of the rows sit in one group; empty and repeated titles included.
    rows = [("big" if i % 3 == 0 else f"g{rnd.randrange(5)}", rnd.choice(["", " ", "t", "u"]), f"{i:04d}")
            for i in range(900)]
    df = spark.createDataFrame(rows, "g string, title string, id string")
    want = {}
    for g in {r[0] for r in rows}:
        for n, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda t: (t[1], t[2])), 1):
            want[(g, r[2])] = n
    got = {(r.g, r.id): r["rank"] for r in ranked_within(df, ["g"], ["title", "id"], num_partitions=6).collect()}
    assert got == want


def test_ranked_within_keeps_rows_with_null_keys(spark):
    df = spark.createDataFrame([("a", None, "1"), ("a", "", "2"), ("a", " ", "3"), (None, None, "4")],
                               "g string, title string, id string")
    got = {r.id: r["rank"] for r in ranked_within(df, ["g"], ["title", "id"], num_partitions=3).collect()}
    assert got == {"1": 1, "2": 2, "3": 3, "4": 1}


def test_latest_as_of_matches_brute_force(spark):
    import datetime as dt
    from fleetlens.functions.frames import latest_as_of
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 3, 1)
    # Key "hot" holds most rows; repeated left rows, same-time right rows and null values included.
    left = [("hot" if i % 4 else "k2", t0 + dt.timedelta(minutes=rnd.randrange(-30, 400)), i) for i in range(300)]
    left += left[:20]
    right = [("hot" if i % 3 else rnd.choice(["k2", "k3"]), t0 + dt.timedelta(minutes=rnd.randrange(0, 400, 7)),
              rnd.choice([None, "A", "B", "C"])) for i in range(120)]
    ldf = spark.createDataFrame(left, "k string, ts timestamp, i int")
    rdf = spark.createDataFrame(right, "k string, at timestamp, v string")
    got = sorted((r.k, r.ts, r.i, r.v) for r in
                 latest_as_of(ldf, rdf, ["k"], "ts", "at", F.col("v"), "v", bucket_seconds=3600).collect())
    want = []
    for k, ts, i in left:
        seen = [r for r in right if r[0] == k and r[1] <= ts]
        best = max(seen, key=lambda r: (r[1], r[2] is not None, r[2] or "")) if seen else None
        want.append((k, ts, i, best[2] if best else None))
    assert got == sorted(want)
