"""Publish audits: daily freshness against the deadline, latency, lineage and contract diffs.

The inputs here (attempted runs, publish events, contract columns) hold one row per run,
publish or contract column, so they stay small however large the data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import seconds_between, utc_date, utc_midnight_plus
from tessera.spec import SPEC, ProductSpec


def freshness_sla(runs: DataFrame, publishes: DataFrame, version: str = "v1",
                  spec: ProductSpec = SPEC) -> DataFrame:
    """Every day between the first and last run date: first publish and MET / LATE / MISSED."""
    days = (runs.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
            .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    first = (publishes.filter(F.col("version") == version)
             .groupBy(utc_date("published_at").alias("day"))
             .agg(F.min("published_at").alias("first_published_at")))
    deadline = utc_midnight_plus("day", spec.publish_deadline_seconds)
    return (days.join(first, "day", "left")
            .select("day", "first_published_at",
                    F.when(F.col("first_published_at").isNull(), F.lit("MISSED"))
                    .when(F.col("first_published_at") <= deadline, F.lit("MET"))
                    .otherwise(F.lit("LATE")).alias("sla")))


def sla_monthly_summary(sla: DataFrame) -> DataFrame:
    s = F.col("sla")
    return (sla.groupBy(F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), F.count_if(s == "MET").alias("met"),
                 F.count_if(s == "LATE").alias("late"), F.count_if(s == "MISSED").alias("missed"))
            .withColumn("met_ratio", F.col("met") / F.col("days")))


def publish_latency(runs: DataFrame, publishes: DataFrame) -> DataFrame:
    return (publishes.join(runs.select("run_id", "started_at"), "run_id")
            .select("publish_id", "run_id", "version", "started_at", "published_at",
                    seconds_between("published_at", "started_at").alias("latency_seconds")))


def publish_lineage(publishes: DataFrame, gate: DataFrame, manifest: DataFrame) -> DataFrame:
    day = Window.partitionBy("version", utc_date("published_at")).orderBy(
        F.col("published_at").desc(), F.col("publish_id").desc())
    return (publishes
            .join(gate.select("run_id", F.col("verdict").alias("run_verdict")), "run_id", "left")
            .join(manifest.select("run_id", "record_count"), "run_id", "left")
            .select("publish_id", "run_id", "version", "published_at", "run_verdict", "record_count",
                    (F.row_number().over(day) == 1).alias("last_of_day")))


def contract_version_diff(contract: DataFrame) -> DataFrame:
    """Column changes between consecutive versions of each product's contract."""
    cols = contract.dropDuplicates(["product", "version", "position"])
    vnum = F.regexp_extract("version", r"^v(\d+)$", 1).try_cast("int")
    versions = cols.select("product", "version", vnum.alias("vnum")).distinct()
    w = Window.partitionBy("product").orderBy("vnum")
    pairs = (versions.select("product", F.col("version").alias("to_version"),
                             F.lag("version").over(w).alias("from_version"))
             .filter(F.col("from_version").isNotNull()))
    old = cols.select("product", F.col("version").alias("from_version"), "column_name",
                      F.col("data_type").alias("old_type"), F.col("position").alias("old_pos"))
    new = cols.select("product", F.col("version").alias("to_version"), "column_name",
                      F.col("data_type").alias("new_type"), F.col("position").alias("new_pos"))
    o = pairs.join(old, ["product", "from_version"])
    n = pairs.join(new, ["product", "to_version"])
    j = o.join(n, ["product", "from_version", "to_version", "column_name"], "full")
    change = (F.when(F.col("old_type").isNull() & F.col("old_pos").isNull(), F.lit("added"))
              .when(F.col("new_type").isNull() & F.col("new_pos").isNull(), F.lit("dropped"))
              .when(~F.col("old_type").eqNullSafe(F.col("new_type")), F.lit("retyped"))
              .when(F.col("old_pos") != F.col("new_pos"), F.lit("moved")))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("product", "from_version", "to_version", "column_name", "change",
                    "old_type", "new_type", F.col("change").isin("dropped", "retyped").alias("breaking")))


def run_health(runs: DataFrame, gate: DataFrame, counts: DataFrame, coverage: DataFrame,
               publishes: DataFrame, sla: DataFrame, version: str = "v1") -> DataFrame:
    """One operational row per attempted run."""
    alerts = coverage.groupBy("run_id").agg(F.max(F.col("status") == "ALERT").alias("ca_alert"))
    first = (publishes.filter((F.col("version") == version) & F.col("run_id").isNotNull())
             .groupBy("run_id").agg(F.min("published_at").alias("first_published_at")))
    return (runs.select("run_id", "run_date")
            .join(gate.select("run_id", "verdict", "reason"), "run_id", "left")
            .join(counts, "run_id", "left")
            .join(alerts, "run_id", "left")
            .join(first, "run_id", "left")
            .join(sla.select(F.col("day").alias("run_date"), F.col("sla").alias("day_sla")), "run_date", "left")
            .select("run_id", "run_date", "verdict", "reason", "rows_in", "rows_ok", "rows_warning",
                    "rows_quarantined", "ca_alert", "first_published_at", "day_sla"))
