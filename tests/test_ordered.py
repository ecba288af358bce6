"""The bucketed neighbour helper against a plain sort, with a hot key and empty buckets."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tessera.operators.ordered import hour_bucket, with_neighbour


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbour_matches_sorted_sequence(spark, direction):
    rnd = random.Random(5)
    t0 = dt.datetime(2026, 6, 1)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        hours = rnd.choice([0, 0, 1, 5, 6, 30, 31])
        rows.append((key, i, t0 + dt.timedelta(hours=hours, minutes=rnd.randint(0, 59))))
    df = spark.createDataFrame(rows, "k string, id int, ts timestamp")
    got = {r["id"]: r["nb"] for r in with_neighbour(df, ["k"], ["ts", "id"], "id", "nb",
                                                     hour_bucket("ts"), direction).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for j, r in enumerate(seq):
            other = j - 1 if direction == "previous" else j + 1
            want[r[1]] = seq[other][1] if 0 <= other < len(seq) else None
    assert got == want
