"""Per-run quality counts and the checks built on them.

All counts are one hash aggregate over graded rows (map-side partial aggregation), joined
to the list of successful runs so that runs without in-scope rows report zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.spec import SPEC, ProductSpec


def outcome_counts(graded_rows: DataFrame, runs: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    """``run_id, rows_in, rows_ok, rows_warning, rows_quarantined`` for every run in ``runs``."""
    o = F.col("outcome")
    per_run = graded_rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(o == spec.status_ok).alias("rows_ok"),
        F.count_if(o == spec.status_warning).alias("rows_warning"),
        F.count_if(o == spec.status_quarantine).alias("rows_quarantined"))
    cols = ["rows_in", "rows_ok", "rows_warning", "rows_quarantined"]
    return (runs.select("run_id").join(per_run, "run_id", "left")
            .select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]))


def row_counts(counts: DataFrame) -> DataFrame:
    return counts.select("run_id", "rows_in", "rows_quarantined")


def status_counts(counts: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    """Two rows per run, OK and WARNING, with zero for an absent status."""
    return counts.select("run_id", F.explode(F.array(
        F.struct(F.lit(spec.status_ok).alias("dq_status"), F.col("rows_ok").alias("rows")),
        F.struct(F.lit(spec.status_warning).alias("dq_status"), F.col("rows_warning").alias("rows")),
    )).alias("s")).select("run_id", "s.dq_status", "s.rows")


def non_empty_gate(counts: DataFrame) -> DataFrame:
    silver = F.col("rows_ok") + F.col("rows_warning")
    return counts.select("run_id", silver.alias("silver_rows"),
                         F.when(silver == 0, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("gate"))


def gold_metrics(gold: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    s = F.col("dq_status")
    return gold.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(s == spec.status_ok).alias("ok"),
                    F.count_if(s == spec.status_warning).alias("warning"))


def count_reconciliation(in_scope_rows: DataFrame, silver: DataFrame, quarantine: DataFrame,
                         runs: DataFrame) -> DataFrame:
    """Per run: in-scope input rows versus rows found in Silver and in Quarantine."""
    tagged = (in_scope_rows.select("run_id", F.lit(0).alias("layer"))
              .unionByName(silver.select(F.col("ingest_run_id").alias("run_id"), F.lit(1).alias("layer")))
              .unionByName(quarantine.select(F.col("ingest_run_id").alias("run_id"), F.lit(2).alias("layer"))))
    per_run = tagged.groupBy("run_id").agg(
        F.count_if(F.col("layer") == 0).alias("rows_in"),
        F.count_if(F.col("layer") == 1).alias("silver_rows"),
        F.count_if(F.col("layer") == 2).alias("quarantine_rows"))
    cols = ["rows_in", "silver_rows", "quarantine_rows"]
    out = (runs.select("run_id").join(per_run, "run_id", "left")
           .select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]))
    return out.withColumn("balanced", F.col("rows_in") == F.col("silver_rows") + F.col("quarantine_rows"))


def state_breakdown(graded_rows: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    o = F.col("outcome")
    return (graded_rows.groupBy("run_id", "state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(o == spec.status_ok).alias("ok"),
        F.count_if(o == spec.status_warning).alias("warning"),
        F.count_if(o == spec.status_quarantine).alias("quarantined")))


def quality_trend(counts: DataFrame) -> DataFrame:
    """Rates per run with rows, and their change from the previous such run.

    The window has no partition key, but it runs over one row per run (a small table), so
    a single ordered partition is the right plan.
    """
    rated = (counts.filter(F.col("rows_in") > 0)
             .select("run_id",
                     (F.col("rows_quarantined") / F.col("rows_in")).alias("quarantine_rate"),
                     (F.col("rows_warning") / F.col("rows_in")).alias("warning_rate")))
    w = Window.orderBy("run_id")
    return rated.select("run_id", "quarantine_rate", "warning_rate",
                        (F.col("quarantine_rate") - F.lag("quarantine_rate").over(w)).alias("quarantine_delta"),
                        (F.col("warning_rate") - F.lag("warning_rate").over(w)).alias("warning_delta"))


def quarantine_rate_anomaly(trend: DataFrame, history: int = 7, min_history: int = 3,
                            sigmas: float = 3.0) -> DataFrame:
    """Runs whose quarantine rate exceeds the mean of the preceding runs by ``sigmas`` deviations."""
    w = Window.orderBy("run_id").rowsBetween(-history, -1)
    n = Window.orderBy("run_id")
    r = trend.select("run_id", "quarantine_rate",
                     (F.row_number().over(n) - 1).alias("earlier"),
                     F.avg("quarantine_rate").over(w).alias("baseline_mean"),
                     F.stddev_samp("quarantine_rate").over(w).alias("baseline_std"))
    return (r.filter((F.col("earlier") >= min_history) & (F.col("baseline_std") > 0)
                     & (F.col("quarantine_rate") > F.col("baseline_mean") + sigmas * F.col("baseline_std")))
            .select("run_id", "quarantine_rate", "baseline_mean", "baseline_std"))
