"""Packing groups of rows into fixed-capacity shards, best fit decreasing.

Groups are taken in decreasing size, and each enters the shard whose free space it fills most
tightly. Only the number of groups of each size matters for that, so Spark counts groups per
size, the packing runs on those counts, and every group finds its shard from its rank among
groups of its size. Sizes above 4,096 are rounded up to 12 significant bits, so there are at
most about 2,000 sizes per power of two, whatever the number of groups.

A group larger than a shard cannot stay whole: its rows are dealt by hash into pieces of about
a quarter of a shard, and the pieces are packed. All other groups stay together.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import lookup, running_total
from tessera.session import cut_lineage

#: Sizes keep this many significant bits when groups are counted by size.
BITS = 12


def best_fit(counts: list[tuple[int, int]], capacity: int) -> tuple[list[tuple[int, int, int]], int]:
    """Runs ``(size, first rank, shard)`` that pack ``counts`` of (size, groups), and the number of shards.

    Free spaces are kept in order. A shard that was the tightest fit for one group remains so
    for the next of equal size, so equal groups enter in runs.
    """
    free: list[tuple[int, int]] = []
    runs, shards = [], 0
    for size, left in sorted(counts, reverse=True):
        rank = 0
        while rank < left:
            at = bisect_left(free, (size, -1))
            if at < len(free):
                space, shard = free.pop(at)
            else:
                space, shard = capacity, shards
                shards += 1
            enter = min(left - rank, max(1, space // size))
            runs.append((size, rank, shard))
            rank += enter
            insort(free, (space - enter * size, shard))
    return runs, shards


def tightest(counts: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """The runs of ``best_fit`` at the smallest capacity (to 1 in 100,000) that needs at most ``shards``."""
    total = sum(size * n for size, n in counts)
    low = max(-(-total // shards), max(size for size, _ in counts))
    high = low * 2
    while best_fit(counts, high)[1] > shards:
        high *= 2
    while high - low > low // 100_000 + 1:
        middle = (low + high) // 2
        low, high = (low, middle) if best_fit(counts, middle)[1] <= shards else (middle, high)
    return best_fit(counts, low if best_fit(counts, low)[1] <= shards else high)[0]


def pack(items: DataFrame, id: str, size: str, group: str, shards: int | None = None,
         capacity: int | None = None) -> DataFrame:
    """``items`` plus ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Give either ``capacity``, to use few shards of that size, or ``shards``, to fill that many
    evenly. ``size`` is a positive whole number, and rows with equal ``group`` stay together (a
    null group is one group). Rows with a null or repeated ``id`` are placed one by one, in no
    fixed order among themselves. An empty table gives an empty result.
    """
    work = cut_lineage(items.select(
        F.struct(*items.columns).alias("_row"), F.col(id).alias("_id"), F.col(size).cast("long").alias("_size"),
        F.coalesce(F.xxhash64(group), F.lit(0)).alias("_group"), F.col(group).alias("_exact")))
    total = work.agg(F.sum("_size")).first()[0]
    if not total:
        return items.withColumns({"shard": F.lit(None).cast("int"), "slot": F.lit(None).cast("long")})
    room = capacity or -(-total // shards)
    over = (work.groupBy("_exact").agg(F.sum("_size").alias("_all")).filter(F.col("_all") > room)
            .select(F.col("_exact").alias("_over"), F.ceil(F.col("_all") * 4 / room).alias("_pieces")))
    piece = F.coalesce(F.pmod(F.xxhash64("_id"), F.col("_pieces")), F.lit(0))
    # Fewer groups than shards exceed a shard, so this side of the join is small.
    work = cut_lineage(work.join(F.broadcast(over), F.col("_exact").eqNullSafe(F.col("_over")), "left")
                       .select("_row", "_id", "_size", F.xxhash64("_exact", F.isnull("_exact"), piece).alias("_unit")))

    units = work.groupBy("_unit").agg(F.sum("_size").alias("_all"), F.count(F.lit(1)).alias("_rows"))
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2("_all")) - (BITS - 1), F.lit(0)))
    units = cut_lineage(units.withColumn("_class", (F.ceil(F.col("_all") / step) * step).cast("long"))
                        .withColumn("_one", F.lit(1)))
    counts = [tuple(r) for r in units.groupBy("_class").count().collect()]
    runs = best_fit(counts, capacity)[0] if capacity else tightest(counts, shards)

    spark = items.sparkSession
    plan = (spark.createDataFrame(runs, "_class long, _from long, shard int").groupBy("_class")
            .agg(F.array_sort(F.collect_list(F.struct("_from", "shard"))).alias("_runs")))
    ranked = (running_total(units, "_class", "_unit", "_one", "_rank").join(F.broadcast(plan), "_class")
              .select("_unit", "_rows", F.element_at(
                  F.filter("_runs", lambda r: r["_from"] <= F.col("_rank")), -1)["shard"].alias("shard")))
    placed = lookup(work, cut_lineage(ranked), "_unit", "_rows", "_id").withColumn("_one", F.lit(1))
    return running_total(cut_lineage(placed), "shard", "_id", "_one", "slot").select("_row.*", "shard", "slot")
