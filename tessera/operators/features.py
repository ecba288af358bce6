"""From parsed pages of successful runs to flat, typed feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.rules import in_scope
from tessera.spec import FEATURE_COLUMNS, SPEC, ProductSpec


def successful_runs(gate: DataFrame) -> DataFrame:
    """Run ids whose batch gate passed. One row per attempted run at most, so it is small."""
    return gate.filter(F.col("verdict") == "PASS").select("run_id")


def feature_elements(parsed: DataFrame, gate: DataFrame) -> DataFrame:
    """One row per element of the features array of every landed page of a successful run.

    The run list is bounded by the number of attempted runs (one row each), not by the
    data volume, so it is broadcast and the page side is never shuffled.
    """
    ok = parsed.join(F.broadcast(successful_runs(gate)), "run_id", "left_semi")
    return ok.select("run_id", "page_no", "page_id", F.inline("features"))


def explode_features(elements: DataFrame) -> DataFrame:
    return elements.select("run_id", "page_no", "position", "is_null", "object_id")


def flatten_features(elements: DataFrame) -> DataFrame:
    return elements.select(*FEATURE_COLUMNS)


def scope_filter(elements: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    """In-scope rows: state exactly one of the product's states."""
    return elements.filter(in_scope("state", spec))


def schema_drift(elements: DataFrame, runs: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    """Expected attribute keys absent from a whole run, and unexpected keys present in it.

    Each feature contributes its distinct attribute keys once; the per-run key counts are a
    small aggregate (runs x distinct keys), so the expected-key grid is built from it.
    """
    with_attrs = elements.filter(F.col("has_attributes"))
    per_key = (with_attrs
               .select("run_id", "page_no", "position", F.explode(F.array_distinct("attr_keys")).alias("field_name"))
               .groupBy("run_id", "field_name").agg(F.count(F.lit(1)).alias("features_with_field")))
    expected = F.array(*[F.lit(k) for k in spec.expected_attributes])
    expected_grid = runs.select("run_id", F.explode(expected).alias("field_name"))
    missing = (expected_grid.join(per_key, ["run_id", "field_name"], "left_anti")
               .select("run_id", "field_name", F.lit("missing").alias("drift"),
                       F.lit(0).cast("bigint").alias("features_with_field")))
    unexpected = (per_key.filter(~F.array_contains(expected, F.col("field_name")))
                  .select("run_id", "field_name", F.lit("unexpected").alias("drift"),
                          "features_with_field"))
    return missing.unionByName(unexpected)
