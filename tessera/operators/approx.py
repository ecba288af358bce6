"""Approximate distinct counts and quantiles, and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(rows: DataFrame, keys: list[str], value: str, lg_k: int = 12) -> DataFrame:
    """Distinct non-null ``value`` per group, from an HLL sketch (lgConfigK 12: about 1.6% RSE).

    The sketch keeps an exact list of hashes while a group is small, so small counts are exact.
    The sketch column is kept as well, so dashboards can merge groups later.
    """
    return (rows.groupBy(*keys)
            .agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))
            .select(*keys, F.hll_sketch_estimate("sketch").alias("estimate"), "sketch"))


def approx_quantiles(rows: DataFrame, keys: list[str], value: str, qs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``q, value`` per group: rank error at most ``n / accuracy``."""
    pct = F.percentile_approx(value, qs, accuracy)
    return (rows.filter(F.col(value).isNotNull()).groupBy(*keys).agg(pct.alias("_v"))
            .select(*keys, F.posexplode("_v").alias("_i", "value"))
            .select(*keys, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value"))


def heavy_hitters(values: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Non-null items with more than ``share`` of all rows, and ``n``, how many rows hold each.

    Every task counts its own rows first, so a hot item sends one row per task.
    """
    total = values.agg(F.count(F.lit(1)).alias("_total"))
    return (values.groupBy(column).agg(F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(total))
            .filter(F.col(column).isNotNull() & (F.col("n") > F.col("_total") * F.lit(share))).select(column, "n"))
