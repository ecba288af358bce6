from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.graph import components, connected
from tessera.operators.skew import lookup, running_total


def test_lookup_equals_a_left_join_with_a_hot_key_and_nulls(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 3 == 0, 1)
                                    .otherwise(F.col("id") % 1500).alias("k"))
    table = rows.filter("k is not null and k <> 5").groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("top"))
    got = {tuple(r) for r in lookup(rows, table, "k", "n", "id").select("id", "k", "n", "top").collect()}
    want = {tuple(r) for r in rows.join(table, "k", "left").select("id", "k", "n", "top").collect()}
    assert got == want and len(got) == 4000


def test_lookup_spreads_the_rows_of_a_hot_key_and_of_null(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 4 == 1, None)
                                      .otherwise(F.col("id")).alias("k")).repartition(8)
    table = rows.filter("k is not null").groupBy("k").agg(F.count("*").alias("n"))
    before = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = lookup(rows, table, "k", "n", "id")
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        for c, v in before.items():
            spark.conf.set(c, v)
    assert sum(sizes) == 40_000 and len(sizes) == 8 and max(sizes) < 1.3 * 40_000 / 8


def test_running_total_leaves_no_gap_and_no_overlap(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2500, "hot").otherwise("cold").alias("g"),
                                    (F.col("id") % 5).alias("v"))
    got = running_total(rows, "g", "id", "v", "before").collect()
    for g in ("hot", "cold"):
        at = 0
        for r in sorted((r for r in got if r.g == g), key=lambda r: (r.before, r.v > 0)):
            assert r.before == at
            at += r.v


def test_long_chain_and_hub_are_one_component_each(spark):
    chain = spark.range(5000).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    hub = spark.range(10001, 14000).select(F.col("id").alias("u"), F.lit(20000).alias("v"))
    labels = connected(chain.union(hub))
    sizes = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    assert sizes == {0: 5001, 10001: 4000}


def test_nodes_that_share_a_link_belong_together(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (4, "d"), (9, "z"), (9, "z")],
                                 "node long, link string")
    got = {r.node: r.label for r in components(rows).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 9: 9}
