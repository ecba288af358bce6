"""Nearest neighbours by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is filed in the leaf it descends to. A
search walks the tree best bin first: a priority queue holds open branches by the inner product
of the query with their centre, and leaves are visited in the order they leave the queue. The
number of leaves to visit is calibrated: some queries are compared with all rows, and visits
widen until the leaves seen hold the wanted share of their true neighbours.

Leaves with many rows or many visiting queries are cut into blocks, so no task grows with the
data. A vector that occurs more than k + 1 times keeps its k + 1 smallest ids, since no other
copy can be among the first k of any query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Rows on which the tree is fitted, at most.
SAMPLE = 20_000
#: Rows per leaf that the tree aims at, as far as the sample allows.
LEAF = 500
#: Queries compared with every row to calibrate the search.
PROBES = 64
#: Neighbouring leaves that one task searches together, so that it returns one list per query.
BUNDLE = 16
#: Queries whose visits a task returns at a time.
WALKS = 200
#: Rows and queries that one task compares at a time.
ROWS, QUERIES = 20_000, 4_000


class Tree:
    """Centres and children of each branch; child -1 - n stands for leaf n."""

    def __init__(self, sample: np.ndarray, per_leaf: float, fan: int = 8):
        self.branches: list[tuple[np.ndarray, list[int]]] = []
        self.leaves = 0
        self.random = np.random.default_rng(7)
        self.root = self._grow(sample, per_leaf, fan)

    def _grow(self, rows: np.ndarray, per_leaf: float, fan: int) -> int:
        distinct = np.unique(rows, axis=0) if len(rows) > per_leaf else rows
        fan = min(fan, len(distinct), int(np.ceil(len(rows) / per_leaf)))
        if fan < 2:
            self.leaves += 1
            return -self.leaves
        centres = distinct[self.random.choice(len(distinct), fan, replace=False)]
        for _ in range(12):
            near = nearest_centre(rows, centres)
            centres = np.stack([rows[near == c].mean(0) if (near == c).any() else centres[c] for c in range(fan)])
        near = nearest_centre(rows, centres)
        used = [c for c in range(fan) if (near == c).any()]
        if len(used) < 2:
            self.leaves += 1
            return -self.leaves
        children = [self._grow(rows[near == c], per_leaf, fan) for c in used]
        self.branches.append((centres[used], children))
        return len(self.branches) - 1

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        leaf = np.zeros(len(rows), dtype=np.int32)
        open_ = [(self.root, np.arange(len(rows)))]
        while open_:
            node, at = open_.pop()
            if node < 0:
                leaf[at] = -1 - node
            elif len(at):
                centres, children = self.branches[node]
                near = nearest_centre(rows[at], centres)
                open_ += [(child, at[near == c]) for c, child in enumerate(children)]
        return leaf

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves, best bin first."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
            else:
                centres, children = self.branches[node]
                for score, child in zip((-(centres @ query)).tolist(), children, strict=True):
                    heapq.heappush(queue, (score, child))


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The k best other rows of each query, ties to the smaller id.

    A matrix product finds the candidates; their scores are then summed the same way for every
    pair, so that equal vectors score exactly alike.
    """
    parts = []
    for at in range(0, len(queries), 256):
        some = queries[at:at + 256]
        score = some @ rows.T
        score[query_ids[at:at + 256, None] == ids[None, :]] = -np.inf
        if len(ids) > k:
            least = np.partition(score, -k, axis=1)[:, -k, None]
            q, r = np.nonzero((score >= least - 1e-9 * (1 + np.abs(least))) & np.isfinite(score))
        else:
            q, r = np.nonzero(np.isfinite(score))
        exact = (some[q] * rows[r]).sum(axis=1)
        order = np.lexsort((ids[r], -exact, q))
        q, r, exact = q[order], r[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        keep = rank < k
        parts.append(pd.DataFrame({"query_id": query_ids[at:at + 256][q[keep]], "vec_id": ids[r[keep]], "score": exact[keep]}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``vec_id, v`` of vectors of the most common length without null, non-finite or only zero components."""
    fine = vectors.select(F.col(id).alias("vec_id"), F.col(vector).alias("v")).filter(
        F.col("vec_id").isNotNull() & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    length = fine.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.filter(F.size("v") == (length.n if length else 0))


def first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def walk(batches: Iterator[pd.DataFrame], tree: Tree, visits: int) -> Iterator[pd.DataFrame]:
    """``query_id, q, bundle, leaves`` for each bundle of leaves that a query ``vec_id, v`` visits.

    Bit n of ``leaves`` stands for the bundle's leaf n. Few queries are returned at a time, since each
    has a row with its vector for every bundle.
    """
    bundles = tree.leaves // BUNDLE + 1
    for b in batches:
        for at in range(0, len(b), WALKS):
            some = b.iloc[at:at + WALKS]
            bits = np.zeros((len(some), bundles), np.int32)
            for n, q in enumerate(matrix(some["v"])):
                leaves = np.fromiter(islice(tree.visit(q), visits), np.int32)
                np.bitwise_or.at(bits[n], leaves // BUNDLE, 1 << leaves % BUNDLE)
            n, bundle = np.nonzero(bits)
            yield pd.DataFrame({"query_id": some["vec_id"].to_numpy()[n], "q": some["v"].to_numpy()[n],
                                "bundle": bundle.astype(np.int32), "leaves": bits[n, bundle]})


def search(vectors: DataFrame, id: str, vector: str, is_query, k: int = 20, recall: float = 0.95) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest other rows of each row for which ``is_query`` holds.

    ``is_query`` is a condition on ``vec_id``. Ids are unique. Unusable vectors (see ``usable``)
    take no part; with fewer than k others, all are returned.
    """
    spark = vectors.sparkSession
    fine = cut_lineage(usable(vectors, id, vector))
    found = "query_id long, vec_id long, score double"
    total = fine.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    part = fine.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) <= 1_000_003 * SAMPLE / total).limit(2 * SAMPLE)
    tree = Tree(matrix(part.toPandas()["v"]) if part.head(1) else matrix(fine.limit(100).toPandas()["v"]),
                max(20.0, LEAF * min(1.0, SAMPLE / total)))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(leaf=tree.file(matrix(b["v"])))

    copies = Window.partitionBy("h", "v").orderBy("vec_id")
    rows = (fine.withColumn("h", F.xxhash64("v")).withColumn("copy", F.row_number().over(copies))
            .filter(F.col("copy") <= k + 1).select("vec_id", "v"))
    rows = cut_lineage(rows.mapInPandas(file, f"vec_id long, v {fine.schema['v'].dataType.simpleString()}, leaf int"))
    queries = fine.filter(is_query)

    probes = queries.orderBy(F.xxhash64("vec_id")).limit(PROBES).toPandas()
    if not len(probes):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    probe_ids, probe_rows = probes["vec_id"].to_numpy(), matrix(probes["v"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield best(probe_ids, probe_rows, b["vec_id"].to_numpy(), matrix(b["v"]), k)

    truth = first(rows.mapInPandas(compare, found), k).join(rows.select("vec_id", "leaf"), "vec_id").toPandas()
    place = {i: {leaf: n for n, leaf in enumerate(tree.visit(q))} for i, q in zip(probe_ids, probe_rows, strict=True)}
    needed = sorted(place[q][leaf] + 1 for q, leaf in zip(truth["query_id"], truth["leaf"], strict=True))
    visits = needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1

    asked = cut_lineage(queries.mapInPandas(lambda batches: walk(batches, tree, visits),
                                            f"query_id long, q {fine.schema['v'].dataType.simpleString()}, bundle int, leaves int"))
    rows = rows.withColumn("bundle", F.floor(F.col("leaf") / BUNDLE).cast("int"))
    # One row per bundle, of which there are fewer than leaves, so at most SAMPLE / 20.
    blocks = F.broadcast(cut_lineage(
        rows.groupBy("bundle").agg(F.ceil(F.count(F.lit(1)) / ROWS).cast("int").alias("row_blocks"))
        .join(asked.groupBy("bundle").agg(F.ceil(F.count(F.lit(1)) / QUERIES).cast("int").alias("query_blocks")), "bundle")))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    deal = lambda x, n: F.pmod(F.xxhash64(x), F.col(n)).cast("int")
    left = (rows.join(blocks, "bundle").withColumn("a", deal("vec_id", "row_blocks")).withColumn("b", every("query_blocks"))
            .select("bundle", "a", "b", "leaf", "vec_id", "v"))
    right = (asked.join(blocks, "bundle").withColumn("b", deal("query_id", "query_blocks")).withColumn("a", every("row_blocks"))
             .select("bundle", "a", "b", "leaves", "query_id", "q"))

    def meet(r: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for leaf, some in r.groupby("leaf"):
            asking = q[(q["leaves"].to_numpy() >> (leaf % BUNDLE) & 1) == 1]
            if len(asking):
                parts.append(best(asking["query_id"].to_numpy(), matrix(asking["q"]), some["vec_id"].to_numpy(), matrix(some["v"]), k))
        if not parts:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return (pd.concat(parts).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                .groupby("query_id").head(k))

    near = left.groupBy("bundle", "a", "b").cogroup(right.groupBy("bundle", "a", "b")).applyInPandas(meet, found)
    return first(near, k).select("query_id", "rank", "vec_id", "score")
