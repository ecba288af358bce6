"""Grading of in-scope feature rows and the Silver, Quarantine and Gold projections.

All rules are evaluated in one projection; Silver and Quarantine are two complementary
filters over it, so every in-scope row lands in exactly one of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.rules import invalid_coordinates, missing_city, outcome
from tessera.sources.envelope import KIND_ABSENT, KIND_NOT_NUMERIC
from tessera.spec import (FEATURE_COLUMNS, GOLD_V1_COLUMNS, GRADED_COLUMNS, QUARANTINE_COLUMNS,
                          SILVER_COLUMNS, SPEC, ProductSpec)

__all__ = ["GRADED_COLUMNS"]


def graded(in_scope_rows: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    """Every in-scope row with exactly one outcome: OK, WARNING or QUARANTINE."""
    return in_scope_rows.withColumn("outcome", outcome(spec=spec))


def invalid_coordinate_flags(in_scope_rows: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    return in_scope_rows.select("run_id", "page_no", "position", "longitude", "latitude",
                                invalid_coordinates(spec=spec).alias("invalid"))


def missing_city_flags(in_scope_rows: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    return in_scope_rows.select("run_id", "page_no", "position", "city",
                                missing_city(spec=spec).alias("warn"))


def quarantine_rows(graded_rows: DataFrame, clock: dt.datetime,
                    spec: ProductSpec = SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected rows with their reason code and the job's ingest timestamp."""
    q = graded_rows.filter(F.col("outcome") == spec.status_quarantine)
    return (q.withColumnRenamed("run_id", "ingest_run_id")
            .withColumns({"reason_code": F.lit(spec.invalid_coordinates_code),
                          "ingest_timestamp": F.lit(clock).cast("timestamp")})
            .select(*QUARANTINE_COLUMNS, *keep))


def valid_rows(graded_rows: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    """Rows passing the hard rule: the exact complement of ``quarantine_rows``."""
    return (graded_rows.filter(F.col("outcome") != spec.status_quarantine)
            .select(*FEATURE_COLUMNS))


def silver_rows(graded_rows: DataFrame, clock: dt.datetime, spec: ProductSpec = SPEC,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows with dq_status, the warning list (never null) and ingest audit columns."""
    v = graded_rows.filter(F.col("outcome") != spec.status_quarantine)
    warned = F.col("outcome") == spec.status_warning
    warnings = F.array_compact(F.array(F.when(warned, F.lit(spec.missing_city_code))))
    return (v.withColumns({
        "dq_status": F.when(warned, F.lit(spec.status_warning)).otherwise(F.lit(spec.status_ok)),
        "dq_warnings": warnings,
        "ingest_run_id": F.col("run_id"),
        "ingest_timestamp": F.lit(clock).cast("timestamp"),
    }).select(*SILVER_COLUMNS, *keep))


def gold_projection(silver: DataFrame, clock: dt.datetime, spec: ProductSpec = SPEC,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Consumer columns of contract v1 plus the publish audit. No filter and no dedup."""
    return (silver.withColumns({"published_timestamp": F.lit(clock).cast("timestamp"),
                                "data_product": F.lit(spec.product)})
            .select(*GOLD_V1_COLUMNS, *keep))


def coordinate_defects(in_scope_rows: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    """Per run, axis and defect kind, the number of in-scope rows with that coordinate defect."""
    def kind(value: str, value_kind: str, lo: float, hi: float):
        v = F.col(value)
        return (F.when(F.col(value_kind) == KIND_ABSENT, F.lit("absent"))
                .when(F.col(value_kind) == KIND_NOT_NUMERIC, F.lit("not_numeric"))
                .when(F.isnan(v), F.lit("nan"))
                .when(~v.between(F.lit(lo), F.lit(hi)), F.lit("out_of_range")))
    axes = in_scope_rows.select(
        "run_id",
        F.explode(F.array(
            F.struct(F.lit("longitude").alias("axis"),
                     kind("longitude", "x_kind", *spec.lon_bounds).alias("defect")),
            F.struct(F.lit("latitude").alias("axis"),
                     kind("latitude", "y_kind", *spec.lat_bounds).alias("defect")),
        )).alias("a"))
    return (axes.select("run_id", "a.axis", "a.defect").filter(F.col("defect").isNotNull())
            .groupBy("run_id", "axis", "defect").agg(F.count(F.lit(1)).alias("rows")))
