"""Spatial reports: grid density, shared points, exact nearest neighbours, clusters.

Nearest-neighbour search is exact without comparing all pairs. Points are placed on the
unit sphere and bucketed into cubic cells of edge ``s``; each query point is compared only
with reference points in the 27 cells around its own. Any point outside that block is more
than ``s`` away (as a straight chord), so a candidate within ``s`` is provably the nearest.
Queries left without such a candidate move to a cell four times larger, up to a level whose
block covers the whole sphere. Identical points are collapsed before the search, so a place
holding a large share of all rows is a single reference point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import chord_to_km, haversine_km, unit_vector
from tessera.session import cut_lineage

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("bigint")


def _with_xyz(df: DataFrame, lon: str, lat: str) -> DataFrame:
    x, y, z = unit_vector(F.col(lon), F.col(lat))
    return df.withColumns({"_x": x, "_y": y, "_z": z})


def base_cell_size(refs: DataFrame, per_cell: float = 4.0) -> float:
    """First-level cell edge: about ``per_cell`` reference points in the densest cell.

    Points lie on a surface, so the count per cell scales with the covered area; the area
    is taken from the longitude/latitude bounding box (in radians, on the unit sphere), and
    the edge is then shrunk by the square root of the densest cell's excess.
    """
    import math

    b = refs.agg(F.count(F.lit(1)).alias("n"),
                 F.min("r_lon").alias("lo_lon"), F.max("r_lon").alias("hi_lon"),
                 F.min("r_lat").alias("lo_lat"), F.max("r_lat").alias("hi_lat")).first()
    if not b["n"]:
        return 2.0
    dlon = math.radians(b["hi_lon"] - b["lo_lon"]) or 1e-6
    dlat = math.radians(b["hi_lat"] - b["lo_lat"]) or 1e-6
    area = dlon * dlat * max(0.05, math.cos(math.radians((b["hi_lat"] + b["lo_lat"]) / 2)))
    size = min(2.0, max(1e-7, math.sqrt(per_cell * area / b["n"])))
    # Shrink the first level until the densest cell holds about per_cell points, so a dense
    # cluster is compared cell by cell at a fine level; sparse points move up level by level.
    densest = (refs.groupBy(_cell(F.col("_x"), size), _cell(F.col("_y"), size), _cell(F.col("_z"), size))
               .count().agg(F.max("count")).first()[0])
    return max(1e-7, size / math.sqrt(max(1.0, densest / per_cell)))


def nearest(queries: DataFrame, refs: DataFrame, qid: str, rid: str, partition: list[str],
            tie: str, exclude_same_point: bool = False) -> DataFrame:
    """Exact nearest reference point for every query point.

    ``queries``: ``qid, *partition, longitude, latitude``; ``refs``: ``rid, *partition,
    longitude, latitude, tie``. Returns ``qid, rid, tie, distance_km`` for queries that have
    a candidate; the minimum is by ``(distance_km, tie)``. With ``exclude_same_point`` a
    reference at exactly the query's coordinates is never a candidate.

    The first cell size is derived from the density of the reference points, so most
    queries are settled at the first level; each level's leftovers are checkpointed.
    Both inputs are read once per level, so callers pass materialised frames.
    """
    q = _with_xyz(queries.select(qid, *partition, F.col("longitude").alias("q_lon"),
                                 F.col("latitude").alias("q_lat")), "q_lon", "q_lat")
    r = _with_xyz(refs.select(rid, *partition, tie, F.col("longitude").alias("r_lon"),
                              F.col("latitude").alias("r_lat")), "r_lon", "r_lat")
    results = []
    size = base_cell_size(r)
    pending = q
    while True:
        last = size >= 2.0
        offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in _OFFSETS])
        qc = pending.select("*", F.explode(offsets).alias("_o")).select(
            "*", (_cell(F.col("_x"), size) + F.col("_o")[0]).alias("_cx"),
            (_cell(F.col("_y"), size) + F.col("_o")[1]).alias("_cy"),
            (_cell(F.col("_z"), size) + F.col("_o")[2]).alias("_cz")).drop("_o")
        rc = r.select(rid, *partition, tie, "r_lon", "r_lat",
                      _cell(F.col("_x"), size).alias("_cx"), _cell(F.col("_y"), size).alias("_cy"),
                      _cell(F.col("_z"), size).alias("_cz"))
        cand = qc.drop("_x", "_y", "_z").join(rc, [*partition, "_cx", "_cy", "_cz"])
        if exclude_same_point:
            cand = cand.filter(~((F.col("q_lon") == F.col("r_lon")) & (F.col("q_lat") == F.col("r_lat"))))
        cand = cand.withColumn("distance_km", haversine_km(F.col("q_lon"), F.col("q_lat"),
                                                           F.col("r_lon"), F.col("r_lat")))
        best = (cand.groupBy(qid)
                .agg(F.min(F.struct("distance_km", tie, rid)).alias("b"))
                .select(qid, "b.*"))
        if last:
            results.append(best)
            break
        # Anything outside the 27-cell block is more than one cell edge away (as a chord).
        best = cut_lineage(best)
        done = best.filter(F.col("distance_km") <= F.lit(chord_to_km(size) * (1 - 1e-9)))
        results.append(done)
        pending = cut_lineage(pending.join(done.select(qid), qid, "left_anti"))
        if pending.isEmpty():
            break
        size = min(2.0, size * 4.0)
    out = results[0]
    for extra in results[1:]:
        out = out.unionByName(extra)
    return out.select(qid, rid, tie, "distance_km")


def nearest_other_object(points: DataFrame) -> DataFrame:
    """For each object (``object_id, longitude, latitude``), the nearest other object."""
    points = cut_lineage(points.select("object_id", "longitude", "latitude"))
    places = (points.groupBy("longitude", "latitude")
              .agg(F.count(F.lit(1)).alias("n"), F.min("object_id").alias("min_id")))
    # Second smallest id at a shared place: the smallest id above the first.
    second = (points.join(places.select("longitude", "latitude", "min_id"), ["longitude", "latitude"])
              .filter(F.col("object_id") > F.col("min_id"))
              .groupBy("longitude", "latitude").agg(F.min("object_id").alias("second_id")))
    shared = (points.join(places.filter(F.col("n") > 1).select("longitude", "latitude", "min_id"),
                          ["longitude", "latitude"])
              .join(second, ["longitude", "latitude"])
              .select("object_id",
                      F.when(F.col("object_id") == F.col("min_id"), F.col("second_id"))
                      .otherwise(F.col("min_id")).alias("nearest_object_id"),
                      F.lit(0.0).alias("distance_km")))
    alone = points.join(places.filter(F.col("n") == 1).select("longitude", "latitude"),
                        ["longitude", "latitude"])
    refs = places.select(F.col("min_id").alias("rid"), "longitude", "latitude",
                         F.col("min_id").alias("tie"))
    found = nearest(alone.select(F.col("object_id"), "longitude", "latitude"), refs,
                    "object_id", "rid", [], "tie", exclude_same_point=True)
    return shared.unionByName(found.select("object_id", F.col("rid").alias("nearest_object_id"), "distance_km"))


def grid_density(rows: DataFrame) -> DataFrame:
    """Rows and distinct keys per one-degree cell (a point on a line belongs east/north)."""
    return (rows.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
            .groupBy(F.floor("longitude").cast("int").alias("cell_lon"),
                     F.floor("latitude").cast("int").alias("cell_lat"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("chapter_id").alias("chapters")))


def duplicate_locations(rows: DataFrame) -> DataFrame:
    """Exact points shared by more than one distinct object. Pairs are made distinct first."""
    pairs = rows.filter(F.col("object_id").isNotNull()).select("longitude", "latitude", "object_id").distinct()
    return (pairs.groupBy("longitude", "latitude")
            .agg(F.array_sort(F.collect_list("object_id")).alias("object_ids"))
            .filter(F.size("object_ids") > 1))


def city_suggestions(silver: DataFrame, spec_ok: str = "OK", spec_warning: str = "WARNING") -> DataFrame:
    """Nearest same-state OK row's city for every WARNING row (ties by smallest city)."""
    silver = cut_lineage(silver.select("ingest_run_id", "page_no", "position", "chapter_id", "city",
                                       "state", "longitude", "latitude", "dq_status"))
    train = silver.filter((F.col("dq_status") == spec_ok) & F.col("city").isNotNull())
    # Several training rows at one place: the smallest city wins any tie there.
    places = (train.groupBy("state", "longitude", "latitude").agg(F.min("city").alias("city"))
              .withColumn("rid", F.struct("longitude", "latitude")))
    targets = silver.filter(F.col("dq_status") == spec_warning)
    tplaces = (targets.select("state", "longitude", "latitude").distinct()
               .withColumn("qid", F.struct("state", "longitude", "latitude")))
    found = nearest(tplaces, places, "qid", "rid", ["state"], "city")
    tp = tplaces.join(found, "qid", "left")
    return (targets.join(tp.select("state", "longitude", "latitude",
                                   F.col("city").alias("suggested_city"), "distance_km"),
                         ["state", "longitude", "latitude"], "left")
            .select("ingest_run_id", "page_no", "position", "chapter_id", "suggested_city", "distance_km"))


def location_clusters(points: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Regional clusters of published points with Spark ML k-means on unit-sphere vectors."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    xyz = _with_xyz(points, "longitude", "latitude")
    data = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="features").transform(xyz)
    n = max(1, k)
    model = KMeans(k=n, seed=seed, featuresCol="features", predictionCol="cluster_id").fit(data)
    labelled = model.transform(data)
    centres = (labelled.groupBy("cluster_id")
               .agg(F.count(F.lit(1)).alias("cluster_size"),
                    F.avg("_x").alias("cx"), F.avg("_y").alias("cy"), F.avg("_z").alias("cz")))
    centres = centres.select("cluster_id", "cluster_size",
                             F.degrees(F.atan2("cy", "cx")).alias("centre_longitude"),
                             F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("centre_latitude"))
    out = labelled.drop("features", "_x", "_y", "_z").join(F.broadcast(centres), "cluster_id")
    return out.withColumn("distance_to_centre_km", haversine_km(
        F.col("longitude"), F.col("latitude"), F.col("centre_longitude"), F.col("centre_latitude")))


