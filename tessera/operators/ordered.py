"""Neighbour values in an ordered sequence per key, without one task per key.

A plain ``lag``/``lead`` window over ``partitionBy(key)`` sorts each key's whole history in
a single task; one hot key (say, a synchronisation service with a tenth of all edits) would
then be a single straggler. These helpers split each key's sequence into time buckets,
run the window per ``(key, bucket)``, and stitch bucket edges with a small per-bucket table
(one row per key and bucket). The results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def hour_bucket(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS))


def with_neighbour(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                   bucket: Column, direction: str = "previous") -> DataFrame:
    """Add ``name``: ``value`` of the previous (or next) row of the same key in ``order``.

    ``order`` must be a total order within a key. ``bucket`` must be non-decreasing in that
    order (e.g. the hour of the leading timestamp). Rows are shuffled once, by key and
    bucket; the per-bucket edge table is cut from the same windowed rows, so the shuffle is
    shared rather than repeated.
    """
    prev = direction == "previous"
    shift = F.lag if prev else F.lead
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    one = F.lit(1)
    d = (df.withColumn("_bucket", bucket)
         .withColumn(name, shift(F.col(value)).over(w))
         .withColumn("_first", F.lag(one).over(w).isNull())
         .withColumn("_last", F.lead(one).over(w).isNull()))
    # The bucket's last value feeds the next bucket's first row, and the bucket's first
    # value feeds the previous bucket's last row.
    edges = d.filter(F.col("_last" if prev else "_first")).select(*keys, "_bucket", F.col(value).alias("_edge"))
    bw = Window.partitionBy(*keys).orderBy("_bucket")
    carry = edges.select(*keys, "_bucket", shift("_edge").over(bw).alias("_carry"))
    d = d.join(carry, [*keys, "_bucket"], "left")
    at_edge = F.col("_first" if prev else "_last")
    return (d.withColumn(name, F.when(at_edge, F.col("_carry")).otherwise(F.col(name)))
            .drop("_bucket", "_first", "_last", "_carry"))
