"""Exact nearest neighbours on built points: a dense cluster, sparse points and exact ties."""

from __future__ import annotations

import random

from plain_model import haversine

from tessera.operators.spatial import nearest_other_object


def test_nearest_other_object_matches_brute_force(spark):
    rnd = random.Random(11)
    pts = []
    for i in range(300):  # a dense cluster of distinct points
        pts.append((i, -118.25 + rnd.uniform(-0.001, 0.001), 34.05 + rnd.uniform(-0.001, 0.001)))
    for i in range(300, 360):  # sparse points over a wide area
        pts.append((i, rnd.uniform(-125, -70), rnd.uniform(25, 49)))
    pts += [(400, 10.0, 10.0), (401, 10.0, 10.0), (402, 170.0, -45.0), (403, 0.0, 0.0)]
    df = spark.createDataFrame(pts, "object_id long, longitude double, latitude double")
    got = {r["object_id"]: (r["nearest_object_id"], r["distance_km"]) for r in nearest_other_object(df).collect()}
    assert set(got) == {p[0] for p in pts}
    for o, x, y in pts:
        best = min((haversine(x, y, px, py), q) for q, px, py in pts if q != o)
        nid, dist = got[o]
        assert abs(dist - best[0]) < 1e-6, (o, dist, best)
        assert nid == best[1] or abs(haversine(x, y, *[(px, py) for q, px, py in pts if q == nid][0]) - best[0]) < 1e-9
