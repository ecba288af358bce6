"""Change-feed operators: redelivery removal, current state, history, sessions, rankings.

The feed is one row per delivered message. Copies of one ``edit_id`` are identical, so
deduplication is a ``dropDuplicates`` on the key. The effective order of one object's edits
is ``(edited_at, edit_id)``; arrival order never matters.

Per-object and per-editor work is done with aggregates (map-side partial aggregation keeps a
hot object from landing in one task) or with the bucketed neighbour helper in ``ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.rules import in_scope, normalized_op, outcome
from tessera.functions.time import seconds_between
from tessera.operators.ordered import hour_bucket, with_neighbour
from tessera.spec import SPEC, ProductSpec

KNOWN_OPS = ("add", "update", "delete")
STATE_COLUMNS = ["object_id", "chapter_id", "chapter_name", "city", "state", "longitude",
                 "latitude", "last_edit_id", "last_edited_at", "edits"]


def dedup_edits(edits: DataFrame) -> DataFrame:
    """One row per edit_id."""
    return edits.dropDuplicates(["edit_id"])


def edit_values(prefix: str = "") -> list:
    """Flat record columns of an edit (a null struct gives nulls)."""
    return [F.col("attributes.ChapterID").alias(prefix + "chapter_id"),
            F.col("attributes.University_Chapter").alias(prefix + "chapter_name"),
            F.col("attributes.City").alias(prefix + "city"),
            F.col("attributes.State").alias(prefix + "state"),
            F.col("geometry.x").alias(prefix + "longitude"),
            F.col("geometry.y").alias(prefix + "latitude")]


def flat_edits(edits: DataFrame) -> DataFrame:
    """Deduplicated edits with normalised op and flat record columns."""
    return edits.select("edit_id", "object_id", normalized_op("op").alias("nop"), "op",
                        "edited_at", "received_at", "editor", *edit_values())


def object_summary(flat: DataFrame) -> DataFrame:
    """Per object: its last known-op edit (values, id, time, op) and its number of edits.

    Rows are deduplicated edits. One aggregate with partial aggregation on the map side.
    """
    known = F.col("nop").isin(*KNOWN_OPS)
    order = F.when(known, F.struct("edited_at", "edit_id"))
    last = F.struct("nop", "edit_id", "edited_at", "chapter_id", "chapter_name", "city", "state",
                    "longitude", "latitude")
    return flat.groupBy("object_id").agg(F.max_by(last, order).alias("last"),
                                         F.count(F.lit(1)).alias("edits"))


def current_state(flat: DataFrame) -> DataFrame:
    """Current state per object: its last known-op edit wins; a final delete removes it."""
    s = object_summary(flat)
    return (s.filter(F.col("last").isNotNull() & (F.col("last.nop") != "delete"))
            .select("object_id", "last.chapter_id", "last.chapter_name", "last.city", "last.state",
                    "last.longitude", "last.latitude",
                    F.col("last.edit_id").alias("last_edit_id"),
                    F.col("last.edited_at").alias("last_edited_at"), "edits"))


def history_scd2(flat: DataFrame) -> DataFrame:
    """Validity intervals of each object's values: one row per add or update edit."""
    known = flat.filter(F.col("nop").isin(*KNOWN_OPS))
    nxt = with_neighbour(known, ["object_id"], ["edited_at", "edit_id"], "edited_at", "valid_to",
                         hour_bucket("edited_at"), direction="next")
    return (nxt.filter(F.col("nop") != "delete")
            .select("object_id", "edit_id", "chapter_id", "chapter_name", "city", "state",
                    "longitude", "latitude", F.col("edited_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def late_edits(edits: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    delay = seconds_between("received_at", "edited_at")
    return (edits.select("edit_id", "object_id", "edited_at", "received_at", delay.alias("delay_seconds"))
            .filter(F.col("delay_seconds") > threshold_seconds))


def sequence_anomalies(flat: DataFrame) -> DataFrame:
    """Edits that contradict the previous known-op edit of their object, or have an unknown op."""
    known = flat.filter(F.col("nop").isin(*KNOWN_OPS))
    prev = with_neighbour(known, ["object_id"], ["edited_at", "edit_id"], "nop", "prev_op",
                          hour_bucket("edited_at"), direction="previous")
    anomaly = (F.when((F.col("nop") == "add") & F.col("prev_op").isNotNull()
                      & (F.col("prev_op") != "delete"), F.lit("ADD_EXISTING"))
               .when(F.col("nop").isin("update", "delete")
                     & (F.col("prev_op").isNull() | (F.col("prev_op") == "delete")), F.lit("MISSING_TARGET")))
    flagged = prev.select("edit_id", "object_id", "op", anomaly.alias("anomaly"))
    unknown = (flat.filter(~F.col("nop").isin(*KNOWN_OPS) | F.col("nop").isNull())
               .select("edit_id", "object_id", "op", F.lit("UNKNOWN_OP").alias("anomaly")))
    return flagged.filter(F.col("anomaly").isNotNull()).unionByName(unknown)


def editor_sessions(flat: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Work sessions per editor: a gap of more than ``gap_seconds`` starts a new one."""
    e = flat.filter(F.col("editor").isNotNull())
    order = ["edited_at", "edit_id"]
    bucket = hour_bucket("edited_at")
    e = with_neighbour(e, ["editor"], order, "edited_at", "prev_at", bucket)
    starts = F.col("prev_at").isNull() | (seconds_between("edited_at", "prev_at") > gap_seconds)
    e = e.withColumn("_start", F.when(starts, F.col("edited_at"))).withColumn("_bucket", bucket)
    # Latest session start at or before each row: running max within the bucket, else the
    # latest start of any earlier bucket of the same editor.
    w = Window.partitionBy("editor", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("_in_bucket", F.max("_start").over(w))
    per_bucket = e.groupBy("editor", "_bucket").agg(F.max("_start").alias("_bucket_start"))
    bw = Window.partitionBy("editor").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("editor", "_bucket", F.max("_bucket_start").over(bw).alias("_carry"))
    e = e.join(carry, ["editor", "_bucket"], "left")
    e = e.withColumn("session_start", F.coalesce("_in_bucket", "_carry"))
    return (e.groupBy("editor", "session_start")
            .agg(F.max("edited_at").alias("session_end"), F.count(F.lit(1)).alias("edits"),
                 F.count_distinct("object_id").alias("objects")))


def hot_objects_topk(edits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` objects with most distinct edits (ties by smaller object_id) and their share."""
    per = edits.groupBy("object_id").agg(F.count(F.lit(1)).alias("edits"))
    total = edits.agg(F.count(F.lit(1)).alias("_total"))
    top = per.orderBy(F.col("edits").desc(), F.col("object_id").asc()).limit(k)
    w = Window.orderBy(F.col("edits").desc(), F.col("object_id").asc())
    return (top.crossJoin(F.broadcast(total))
            .select(F.row_number().over(w).cast("int").alias("rank"), "object_id", "edits",
                    (F.col("edits") / F.col("_total")).alias("share")))


def edit_outcomes(flat: DataFrame, spec: ProductSpec = SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot quality rules applied to in-scope add and update edits."""
    return (flat.filter(F.col("nop").isin("add", "update") & in_scope("state", spec))
            .select("edit_id", "object_id", "state", "city", "longitude", "latitude",
                    outcome(spec=spec).alias("outcome"), *keep))
