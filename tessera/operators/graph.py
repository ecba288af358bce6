"""Connected components, and groups of objects linked through shared attribute values.

Components are found by alternating two steps on the edge list. The first hangs every larger
neighbour of a node on the node's smallest neighbour, the second does the same with the smaller
neighbours. Each pass shortens paths by a large factor, so a chain of thousands of links takes
a handful of passes, and the loop ends when every node hangs on the smallest of its component. An edge always becomes one
edge, so no group is ever expanded into pairs. Nodes with very many edges are joined by
broadcast (see ``skew``), and each pass is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import lookup
from tessera.session import cut_lineage


def _rehang(edges: DataFrame, keep: Column) -> tuple[DataFrame, DataFrame]:
    """For edges (u, v): each v that ``keep`` admits, hung on the smallest node around u; and those per u."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    least = cut_lineage(least.withColumn("m", F.least("m", "u")))
    moved = lookup(edges.filter(keep), least, "u", "n", "v").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved, least


def _settled(edges: DataFrame) -> bool:
    """Whether distinct edges (u, v) are stars: no ``u`` has another edge, either way."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).union(edges.select("v", F.lit(0)))
    tally = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("up").alias("n"))
    return tally.filter("up > 0 AND n > 1").count() == 0


def connected(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``edges(u, v)`` that has an edge to another node.

    ``label`` is the smallest node of the component. Repeated edges and loops are allowed.
    Labels of an earlier result may be given again as edges, with new ones; they cost few passes.
    """
    up = lambda e: e.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = cut_lineage(up(edges))
    while not _settled(edges):
        both = edges.union(edges.select("v", "u"))
        edges = cut_lineage(up(_rehang(both, F.col("v") > F.col("u"))[0]))
        moved, least = _rehang(edges, F.lit(True))
        edges = cut_lineage(up(moved.union(least.select("u", F.col("m").alias("v")))))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(roots)


def components(memberships: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``memberships(node, link)``: nodes sharing a link belong together.

    Each link is replaced by edges from its nodes to the smallest of them.
    """
    rows = cut_lineage(memberships.select("node", "link").distinct())
    first = cut_lineage(rows.groupBy("link").agg(F.min("node").alias("v"), F.count(F.lit(1)).alias("n")))
    labels = connected(lookup(rows, first, "link", "n", "node").select(F.col("node").alias("u"), "v"))
    return (rows.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def linked_object_groups(rows: DataFrame) -> DataFrame:
    """Groups of objects sharing a non-null key or an exact point, directly or transitively."""
    objs = rows.filter(F.col("object_id").isNotNull())
    by_key = objs.filter(F.col("chapter_id").isNotNull()).select(
        F.col("object_id").alias("node"), F.concat(F.lit("k:"), F.col("chapter_id")).alias("link"))
    # Adding 0.0 folds -0.0 into 0.0, so equal doubles give equal text.
    by_point = objs.select(F.col("object_id").alias("node"), F.concat(
        F.lit("p:"), (F.col("longitude") + 0.0).cast("string"), F.lit(","),
        (F.col("latitude") + 0.0).cast("string")).alias("link"))
    labels = components(by_key.unionByName(by_point))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label").filter(F.col("group_size") >= 2)
            .select(F.col("node").alias("object_id"), F.col("label").alias("group_id"), "group_size"))
