"""What earlier runs know about rows and objects that the product lacks now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.spec import SPEC, ProductSpec

PLACE = ["page_no", "position"]


def point_recovery(graded: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    """For every quarantined row, its object's last valid point from an earlier run.

    Rows are first reduced to one per object and run. A window over an object's runs carries the
    last valid point forward, and only runs with rejected rows of the object keep it.
    """
    bad = F.col("outcome") == spec.status_quarantine
    point = F.struct("run_id", "longitude", "latitude")
    runs = (graded.filter("object_id IS NOT NULL").groupBy("object_id", "run_id")
            .agg(F.min_by(point, F.when(~bad, F.struct(*PLACE))).alias("point"), F.max(bad).alias("rejected")))
    earlier = Window.partitionBy("object_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    known = runs.withColumn("last", F.last("point", ignorenulls=True).over(earlier)).filter("rejected").select("object_id", "run_id", "last")
    return (graded.filter(bad).join(known, ["object_id", "run_id"], "left")
            .select(F.col("run_id").alias("ingest_run_id"), *PLACE, "object_id", "chapter_id", F.col("last.run_id").alias("source_run_id"),
                    F.col("last.longitude").alias("suggested_longitude"), F.col("last.latitude").alias("suggested_latitude")))


def unpublished(rows: DataFrame, latest_run: str, spec: ProductSpec = SPEC) -> DataFrame:
    """Objects of any run that the latest run does not publish, why, and when they were last seen.

    ``rows`` are the features of all successful runs, in and out of scope, with ``outcome`` null
    for those out of scope. One aggregate per object answers everything.
    """
    valid = F.coalesce(F.col("outcome").isin(spec.status_ok, spec.status_warning), F.lit(False))
    now = F.col("run_id") == latest_run
    # Of an object's rows in its last run, the first by place: greatest run, then smallest place.
    last = F.struct("run_id", *((-F.col(c)).alias(c) for c in PLACE))
    objects = rows.filter("object_id IS NOT NULL").groupBy("object_id").agg(
        F.max(now & valid).alias("published"), F.max(now & F.col("outcome").isNotNull()).alias("in_scope"), F.max(now).alias("present"),
        F.max("run_id").alias("last_seen_run"), F.max_by("state", last).alias("last_state"),
        F.max(F.when(valid, F.col("run_id"))).alias("last_valid_run"))
    reason = F.when(F.col("in_scope"), "QUARANTINED").when(F.col("present"), "OUT_OF_SCOPE").otherwise("VANISHED")
    return objects.filter("NOT published").select("object_id", reason.alias("reason"), "last_seen_run", "last_state", "last_valid_run")


def quarantine_trend(graded: DataFrame, quarantine: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and rejection reason found in any run: rejected rows, their share, and the change from the run before."""
    total = graded.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_in"))
    found = quarantine.groupBy(F.col("ingest_run_id").alias("run_id"), "reason_code").agg(F.count(F.lit(1)).alias("n"))
    # One row per run and per reason code: both are short lists.
    grid = runs.select("run_id").crossJoin(F.broadcast(found.select("reason_code").distinct()))
    rows = grid.join(found, ["run_id", "reason_code"], "left").join(total, "run_id", "left").withColumn("quarantined", F.coalesce("n", F.lit(0)))
    before = F.lag("quarantined").over(Window.partitionBy("reason_code").orderBy("run_id"))
    return rows.select("run_id", "reason_code", "quarantined", (F.col("quarantined") / F.col("rows_in")).alias("share"),
                       (F.col("quarantined") - before).alias("change"))
