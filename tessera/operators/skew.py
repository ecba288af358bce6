"""Joins and running totals that stay spread out when one key holds much of a table.

A shuffle sends all rows of one key to one task. These helpers give the same results as the
plain join or window, but no task receives a whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Keys with more than this share of all rows are joined by broadcast, so at most 1 / SHARE are.
SHARE = 0.001
#: Slices into which every group of a running total is dealt by hash.
SLICES = 1024


def lookup(rows: DataFrame, table: DataFrame, key: str, weight: str, spread: str, total: int | None = None) -> DataFrame:
    """``rows`` with the columns of ``table`` for their ``key`` (left join; ``table`` has unique keys).

    ``weight`` is the column of ``table`` that counts the rows holding its key. Keys above
    ``SHARE`` of all rows are few by definition and are broadcast; their rows are then dealt
    out by the column ``spread`` instead of by key. Rows with a null key are dealt out too.
    Give the number of rows as ``total`` where it is known; it is summed from ``weight`` otherwise.
    """
    if total is None:
        total = table.agg(F.sum(weight)).first()[0] or 0
    names = [c for c in table.columns if c != key]
    found = F.struct(*names)
    heavy = table.filter(F.col(weight) > total * SHARE).select(key, found.alias("_heavy"))
    # Key and salt are joined as one struct: a constant salt in a column of its own would be
    # folded into the join condition, and rows would be shuffled by key alone.
    light = table.filter(F.col(weight) <= total * SHARE).select(
        F.struct(F.col(key).alias("key"), F.lit(0).alias("salt")).alias("_at"), found.alias("_light"))
    salt = F.when(F.col("_heavy").isNull() & F.col(key).isNotNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(spread), F.lit(SLICES)).cast("int") + 1)
    joined = (rows.join(F.broadcast(heavy), key, "left")
              .withColumn("_at", F.struct(F.col(key).alias("key"), salt.alias("salt")))
              .join(light, "_at", "left"))
    value = F.coalesce("_heavy", "_light")
    return joined.select(*rows.columns, *(value[c].alias(c) for c in names))


def running_total(rows: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """``rows`` plus ``name``: the sum of ``value`` over the rows of the same group before each row.

    The sequence within a group follows a hash of ``order``, then ``order`` itself, so it is
    the same on every run when ``order`` is unique. Each group is summed in ``SLICES`` slices,
    and a small table of slice totals shifts them. ``group`` must not be null.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(SLICES)).cast("int"))
    ahead = (Window.unboundedPreceding, -1)
    by_slice = Window.partitionBy(group).orderBy("_slice").rowsBetween(*ahead)
    in_slice = Window.partitionBy(group, "_slice").orderBy(order, value).rowsBetween(*ahead)
    shifts = (sliced.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
              .select(group, "_slice", F.coalesce(F.sum("_sum").over(by_slice), F.lit(0)).alias("_shift")))
    return (sliced.withColumn("_inner", F.coalesce(F.sum(value).over(in_slice), F.lit(0)))
            .join(shifts, [group, "_slice"])
            .select(*rows.columns, (F.col("_inner") + F.col("_shift")).alias(name)))
