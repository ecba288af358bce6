"""What became of edits and defects over time: publication, repair, provenance and activity.

All of them follow one object's edits in effective order, ``(edited_at, edit_id)``. None keeps
an object's whole history in one task: neighbours are found per hour (see ``ordered``) or after
the edits were reduced to one row per object and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.rules import invalid_coordinates, missing_city
from tessera.functions.time import seconds_between, utc_date
from tessera.operators.changefeed import KNOWN_OPS
from tessera.operators.ordered import hour_bucket, with_neighbour
from tessera.spec import SPEC, ProductSpec

ORDER = ["edited_at", "edit_id"]


def publication_delay(edits: DataFrame, publishes: DataFrame) -> DataFrame:
    """The first publish that could carry each edit: of any run that started after the edit was made.

    ``publishes`` has ``publish_id, run_id, started_at, published_at``, one row per publish of a
    run. Read from the last run to the first, the earliest publish so far serves all edits since
    the run before. That gives one stretch of edit time per run; stretches are cut at midnight,
    so an edit finds its own by day, and among the day's few by time.
    """
    best = F.struct("published_at", "publish_id", "run_id")
    # One row per run start: small enough for a single window, and for a broadcast.
    starts = publishes.groupBy("started_at").agg(F.min(best).alias("own"))
    w = Window.orderBy(F.col("started_at").desc())
    stretches = (starts.withColumn("found", F.min("own").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("after", F.lead("started_at").over(w)))
    first = edits.agg(utc_date(F.min("edited_at")).alias("_first"))
    days = (stretches.crossJoin(F.broadcast(first))
            .withColumn("begin", F.greatest(F.coalesce(utc_date("after"), F.col("_first")), F.col("_first")))
            .filter(F.col("begin") <= utc_date("started_at"))
            .select("found", "after", "started_at", F.explode(F.sequence("begin", utc_date("started_at"))).alias("day")))
    inside = (F.col("edited_at") < F.col("started_at")) & (F.col("after").isNull() | (F.col("edited_at") >= F.col("after")))
    return (edits.withColumn("_day", utc_date("edited_at")).join(F.broadcast(days), (F.col("_day") == F.col("day")) & inside, "left")
            .select("edit_id", "object_id", "edited_at", "found.publish_id", "found.run_id", "found.published_at",
                    seconds_between("found.published_at", "edited_at").alias("delay_seconds")))


def census(flat: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    """Per UTC day and state in scope, how many objects are active there at its begin and end.

    Only the last edit of an object's day counts. Where it moves the object to another state,
    that day has a loss in the old one and a gain in the new one; sums of these over the
    calendar give the numbers of active objects.
    """
    calendar = flat.agg(utc_date(F.min("edited_at")).alias("a"), utc_date(F.max("edited_at")).alias("b"))
    grid = (calendar.filter("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
            .withColumn("state", F.explode(F.array(*map(F.lit, spec.scope)))))
    where = F.when((F.col("nop") != "delete") & F.col("state").isin(*spec.scope), F.col("state"))
    ends = (flat.filter(F.col("nop").isin(*KNOWN_OPS)).groupBy("object_id", utc_date("edited_at").alias("day"))
            .agg(F.max_by(F.struct(where.alias("state")), F.struct(*ORDER)).alias("end")))
    before = F.lag("end.state").over(Window.partitionBy("object_id").orderBy("day"))  # at most one row a day
    moves = (ends.select("day", before.alias("old"), F.col("end.state").alias("new")).filter("NOT old <=> new")
             .select("day", F.explode(F.array(F.struct(F.col("old").alias("state"), F.lit(0).alias("gain")),
                                              F.struct(F.col("new").alias("state"), F.lit(1).alias("gain")))).alias("m"))
             .groupBy("day", "m.state").agg(F.sum("m.gain").alias("gained"), F.sum(1 - F.col("m.gain")).alias("lost")))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    days = grid.join(moves, ["day", "state"], "left").select("day", "state", zero("gained"), zero("lost"))
    closing = F.sum(F.col("gained") - F.col("lost")).over(Window.partitionBy("state").orderBy("day"))
    return (days.withColumn("closing", closing)
            .select("day", "state", (F.col("closing") - F.col("gained") + F.col("lost")).alias("opening"), "gained", "lost", "closing"))


def defect_episodes(flat: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    """Every unbroken run of edits that leave an object with a defect, and the edit that ended it.

    Only edits at which a defect comes or goes are kept. In their order, each one that brings
    the defect is followed by the one that ends it.
    """
    there = F.col("nop") != "delete"
    defects = F.array(*(F.struct(F.lit(code).alias("defect"), (there & rule).alias("has")) for code, rule in (
        (spec.invalid_coordinates_code, invalid_coordinates(spec=spec)), (spec.missing_city_code, missing_city(spec=spec)))))
    keys = ["object_id", "defect"]
    each = (flat.filter(F.col("nop").isin(*KNOWN_OPS))
            .select("object_id", *ORDER, "editor", "nop", F.explode(defects).alias("d")).select("*", "d.*").drop("d"))
    each = with_neighbour(each, keys, ORDER, "has", "had", hour_bucket("edited_at"))
    turns = each.filter(F.col("has") != F.coalesce("had", F.lit(False))).withColumn("edit", F.struct("edit_id", "edited_at", "editor", "nop"))
    turns = with_neighbour(turns, keys, ORDER, "edit", "closed", hour_bucket("edited_at"), direction="next")
    ending = (F.when(F.col("closed").isNull(), "OPEN").when(F.col("closed.nop") == "delete", "DELETED").otherwise("REPAIRED"))
    return turns.filter("has").select(
        "object_id", "defect", F.col("edit_id").alias("opened_edit_id"), F.col("edited_at").alias("opened_at"),
        F.col("editor").alias("opened_by"), F.col("closed.edit_id").alias("closed_edit_id"),
        F.col("closed.edited_at").alias("closed_at"), F.col("closed.editor").alias("closed_by"), ending.alias("ending"),
        seconds_between("closed.edited_at", "edited_at").alias("open_seconds"))


def value_provenance(flat: DataFrame) -> DataFrame:
    """For every value of the current state, the edit that set it: the first since it last changed.

    An edit sets a field if the edit before it held another value, or was a delete, or does not
    exist. The last such edit of each object and field is an aggregate; objects whose last edit
    is a delete have no current values.
    """
    known = flat.filter(F.col("nop").isin(*KNOWN_OPS))
    text, number = ("chapter_id", "chapter_name", "city", "state"), ("longitude", "latitude")
    # Adding 0.0 makes -0.0 equal to 0.0; Spark holds NaN equal to NaN.
    values = F.struct("nop", *text, *((F.col(c) + 0.0).alias(c) for c in number))
    each = with_neighbour(known.withColumn("now", values), ["object_id"], ORDER, "now", "was", hour_bucket("edited_at"))
    gone = F.col("was").isNull() | (F.col("was.nop") == "delete")
    sets = lambda c: (F.col("nop") != "delete") & (gone | ~F.col(f"now.{c}").eqNullSafe(F.col(f"was.{c}")))
    edit, order = F.struct("edit_id", "edited_at", "editor"), F.struct(*ORDER)
    last = each.groupBy("object_id").agg(F.max_by("nop", order).alias("nop"),
                                         *(F.max_by(edit, F.when(sets(c), order)).alias(c) for c in text + number))
    fields = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("edit")) for c in text + number))
    return (last.filter("nop <> 'delete'").select("object_id", F.explode(fields).alias("f"))
            .select("object_id", "f.field", "f.edit.edit_id", "f.edit.edited_at", "f.edit.editor"))
