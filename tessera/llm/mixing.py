"""Mixing sources to target weights with a curriculum that changes over the training run.

Each source gets a share of the run's words by its weight, up to a maximum number of passes
over its documents; what a capped source leaves is shared among the others by weight. Within
the run, a source's rate moves linearly from ``begin`` to ``end`` times its average rate. Its
words are laid end to end, and a word's training position in [0, 1) is the time at which the
integral of the rate reaches it. Sorting by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.skew import running_total
from tessera.session import cut_lineage


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, total: int, passes: int) -> DataFrame:
    """``sources(source_size, weight, ...)`` plus ``target``, the words that each source gives to the run.

    With a common level L, a source gives ``min(passes * size, L * weight)``. Sources reach
    their maximum in the order of maximum per weight, which fixes L by two running sums.
    """
    most = F.col("source_size") * F.lit(float(passes))
    order = Window.orderBy(most / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.lit(float(total)) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # Once one source stays under its maximum, all later ones share its level.
    levels = sources.select("*", level.alias("_level"), most.alias("_most"))
    levels = levels.withColumn("_open", F.when(F.col("_level") * F.col("weight") <= F.col("_most"), F.struct(
        (F.col("_most") / F.col("weight")).alias("ratio"), F.col("_level").alias("level"))))
    common = F.min("_open").over(Window.partitionBy())["level"]
    return levels.select(*sources.columns, F.coalesce(
        F.least("_most", common * F.col("weight")), F.col("_most")).alias("target"))


def mix(docs: DataFrame, id: str, source: str, size: str, weights: DataFrame, passes: int = 3) -> DataFrame:
    """``docs`` plus ``source_size``, ``target``, ``taken`` and ``turns``.

    ``weights(source, weight, begin, end)`` has a row for every source, null included. ``turns``
    holds one ``(position, words)`` per pass that takes words of the document, in training
    order, and ``taken`` is their sum. The last document a source gives is cut to reach its
    target exactly. Documents without words are never taken. Rows with a null or repeated ``id``
    are documents of their own.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("null"))
    work = cut_lineage(docs.select(F.struct(*docs.columns).alias("_row"), F.col(id).alias("_id"), name.alias("source"), F.col(size).alias("_size")))
    sizes = work.groupBy("source").agg(F.sum("_size").alias("source_size"))
    total = work.agg(F.sum("_size")).first()[0] or 0
    shares = targets(sizes.join(weights.withColumn("source", F.coalesce(
        F.concat(F.lit("="), F.col("source")), F.lit("null"))), "source"), total, passes)

    at = running_total(work, "source", "_id", "_size", "_before").join(shares, "source")
    goal = F.round("target").cast("long")
    start = lambda k: F.col("_before") + k * F.col("source_size")
    words = lambda k: F.greatest(F.least(F.col("_size"), goal - start(k)), F.lit(0))
    # The integral of the rate is begin * t + (end - begin) / 2 * t * t, scaled to 1 at t = 1.
    done = lambda k: start(k) / F.greatest(F.col("target"), F.lit(1.0)) * (F.col("begin") + F.col("end")) / 2
    position = lambda k: 2 * done(k) / (F.col("begin") + F.sqrt(F.greatest(
        F.pow("begin", F.lit(2)) + 2 * (F.col("end") - F.col("begin")) * done(k), F.lit(0.0))))
    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda k: F.struct(
        F.coalesce(position(k), F.lit(0.0)).alias("position"), words(k).alias("words"))), lambda t: t["words"] > 0)
    taken = F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + t["words"])
    return at.select("_row.*", "source_size", "target", turns.alias("turns")).withColumn("taken", taken)
