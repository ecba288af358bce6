"""Histories across daily snapshots: diffs, stretches, churn, key stability, regressions.

Successful runs are numbered in run_id order by a window over the run list (one row per
run, small); every per-object computation is then an aggregate or a window over one row
per object and run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.spec import SPEC, ProductSpec

TUPLE = ["chapter_id", "chapter_name", "city", "state", "longitude", "latitude"]


def run_sequence(successful: DataFrame) -> DataFrame:
    """``run_id, seq``: 1 for the oldest successful run, in run_id order."""
    return successful.select("run_id", F.row_number().over(Window.orderBy("run_id")).alias("seq"))


def _with_seq(rows: DataFrame, seq: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(seq), "run_id")


def snapshot_diff(valid: DataFrame, successful: DataFrame) -> DataFrame:
    """Objects added, removed or changed between each successful run and the one before.

    Each object's state in a run is its set of distinct value tuples. Tuples of run ``s``
    are matched to those of run ``s - 1`` with a null-safe full outer join on
    ``(object_id, tuple)``; an unmatched tuple on either side marks a change.
    """
    seq = run_sequence(successful)
    t = (_with_seq(valid.filter(F.col("object_id").isNotNull()), seq)
         .select("seq", "object_id", *TUPLE).distinct())
    cur = t.select(F.col("seq").alias("k"), "object_id", *[F.col(c).alias("c_" + c) for c in TUPLE],
                   F.lit(True).alias("in_cur"))
    prev = t.select((F.col("seq") + 1).alias("k"), F.col("object_id").alias("p_object_id"),
                    *[F.col(c).alias("p_" + c) for c in TUPLE], F.lit(True).alias("in_prev"))
    prev = prev.withColumnRenamed("k", "pk")
    cond = [F.col("k") == F.col("pk"), F.col("object_id") == F.col("p_object_id")] + \
           [F.col("c_" + c).eqNullSafe(F.col("p_" + c)) for c in TUPLE]
    j = cur.join(prev, cond, "full")
    j = j.select(F.coalesce("k", "pk").alias("k"), F.coalesce("object_id", "p_object_id").alias("object_id"),
                 F.coalesce("in_cur", F.lit(False)).alias("in_cur"),
                 F.coalesce("in_prev", F.lit(False)).alias("in_prev"))
    per = j.groupBy("k", "object_id").agg(
        F.max("in_cur").alias("has_cur"), F.max("in_prev").alias("has_prev"),
        F.max(F.col("in_cur") != F.col("in_prev")).alias("unmatched"))
    change = (F.when(F.col("has_cur") & ~F.col("has_prev"), F.lit("added"))
              .when(~F.col("has_cur") & F.col("has_prev"), F.lit("removed"))
              .when(F.col("unmatched"), F.lit("changed")))
    runs = seq.select(F.col("seq").alias("k"), "run_id",
                      F.lag("run_id").over(Window.orderBy("seq")).alias("previous_run_id"))
    return (per.join(F.broadcast(runs), "k")
            .filter(F.col("previous_run_id").isNotNull())
            .withColumn("change", change).filter(F.col("change").isNotNull())
            .select("run_id", "previous_run_id", "object_id", "change"))


def snapshot_history_scd2(valid: DataFrame, successful: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive successful runs with the same object version."""
    seq = run_sequence(successful)
    latest = successful.agg(F.max("run_id").alias("_latest"))
    version = (_with_seq(valid.filter(F.col("object_id").isNotNull()), seq)
               .groupBy("object_id", "seq", "run_id").agg(F.max(F.struct(*TUPLE)).alias("v"))
               .select("object_id", "seq", "run_id", "v.*"))
    w = Window.partitionBy("object_id", *TUPLE).orderBy("seq")
    islands = version.withColumn("_island", F.col("seq") - F.row_number().over(w))
    out = (islands.groupBy("object_id", *TUPLE, "_island")
           .agg(F.min("run_id").alias("valid_from_run"), F.max("run_id").alias("valid_to_run"),
                F.count(F.lit(1)).alias("runs")))
    return (out.crossJoin(F.broadcast(latest))
            .select("object_id", *TUPLE, "valid_from_run", "valid_to_run", "runs",
                    (F.col("valid_to_run") == F.col("_latest")).alias("is_current")))


def first_last_seen(in_scope_rows: DataFrame, latest_run_id: str) -> DataFrame:
    """First and last successful run, number of runs, and presence in the latest run, per key."""
    return (in_scope_rows.filter(F.col("chapter_id").isNotNull())
            .select("chapter_id", "run_id").distinct()
            .groupBy("chapter_id")
            .agg(F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
                 F.count(F.lit(1)).alias("runs_seen"),
                 F.max(F.col("run_id") == F.lit(latest_run_id)).alias("in_latest")))


def key_churn(in_scope_rows: DataFrame, successful: DataFrame) -> DataFrame:
    """Stretches of successful runs where an object is absent between two runs where it is present."""
    seq = run_sequence(successful)
    present = (_with_seq(in_scope_rows.filter(F.col("object_id").isNotNull()), seq)
               .select("object_id", "seq").distinct())
    w = Window.partitionBy("object_id").orderBy("seq")
    gaps = (present.withColumn("prev", F.lag("seq").over(w))
            .filter(F.col("seq") - F.col("prev") > 1)
            .select("object_id", (F.col("prev") + 1).alias("first_seq"), (F.col("seq") - 1).alias("last_seq")))
    names = F.broadcast(seq)
    return (gaps.join(names.select(F.col("seq").alias("first_seq"), F.col("run_id").alias("gap_first_run")), "first_seq")
            .join(names.select(F.col("seq").alias("last_seq"), F.col("run_id").alias("gap_last_run")), "last_seq")
            .select("object_id", "gap_first_run", "gap_last_run",
                    (F.col("last_seq") - F.col("first_seq") + 1).cast("bigint").alias("gap_runs")))


def key_instability(in_scope_rows: DataFrame) -> DataFrame:
    """Keys used by several objects, and objects whose key changes. Pairs are made distinct first."""
    pairs = (in_scope_rows.filter(F.col("object_id").isNotNull() & F.col("chapter_id").isNotNull())
             .select("object_id", "chapter_id").distinct())
    shared = (pairs.groupBy("chapter_id")
              .agg(F.array_sort(F.collect_list("object_id")).alias("ids"))
              .filter(F.size("ids") > 1)
              .select(F.lit("shared_key").alias("kind"), F.col("chapter_id").alias("value"),
                      F.transform("ids", lambda x: x.cast("string")).alias("members")))
    changing = (pairs.groupBy("object_id")
                .agg(F.array_sort(F.collect_list("chapter_id")).alias("members"))
                .filter(F.size("members") > 1)
                .select(F.lit("changing_key").alias("kind"), F.col("object_id").cast("string").alias("value"),
                        "members"))
    return shared.unionByName(changing)


def quality_regressions(graded_rows: DataFrame, successful: DataFrame, spec: ProductSpec = SPEC) -> DataFrame:
    """Objects whose worst outcome got worse from the previous successful run to the latest."""
    seq = run_sequence(successful)
    last_two = seq.withColumn("_n", F.max("seq").over(Window.partitionBy()) - F.col("seq")).filter(F.col("_n") <= 1)
    severity = (F.when(F.col("outcome") == spec.status_quarantine, 2)
                .when(F.col("outcome") == spec.status_warning, 1).otherwise(0))
    names = F.array(F.lit(spec.status_ok), F.lit(spec.status_warning), F.lit(spec.status_quarantine))
    worst = (graded_rows.filter(F.col("object_id").isNotNull())
             .join(F.broadcast(last_two.select("run_id", "_n")), "run_id")
             .groupBy("object_id", "_n").agg(F.max(severity).alias("sev")))
    latest = worst.filter(F.col("_n") == 0).select("object_id", F.col("sev").alias("now"))
    before = worst.filter(F.col("_n") == 1).select("object_id", F.col("sev").alias("was"))
    return (latest.join(before, "object_id").filter(F.col("now") > F.col("was"))
            .select("object_id", F.element_at(names, F.col("was") + 1).alias("previous_outcome"),
                    F.element_at(names, F.col("now") + 1).alias("latest_outcome")))


def reconcile_snapshot_with_feed(snapshot_rows: DataFrame, feed_state: DataFrame,
                                 spec: ProductSpec = SPEC) -> DataFrame:
    """Per object: only_snapshot, only_feed, same (its one snapshot tuple equals the feed's) or differs."""
    snap = (snapshot_rows.filter(F.col("object_id").isNotNull()).select("object_id", *TUPLE).distinct())
    feed = feed_state.filter(F.col("state").isin(*spec.scope)).select(
        "object_id", *[F.col(c).alias("f_" + c) for c in TUPLE])
    equal = F.lit(True)
    for col in TUPLE:
        equal = equal & F.col(col).eqNullSafe(F.col("f_" + col))
    per = (snap.join(feed, "object_id", "left")
           .groupBy("object_id")
           .agg(F.count(F.lit(1)).alias("tuples"), F.max(equal).alias("any_equal"),
                F.max(F.col("f_state").isNotNull() | F.col("f_chapter_id").isNotNull()).alias("_f")))
    status = (F.when(F.col("s").isNull(), F.lit("only_feed"))
              .when(F.col("f").isNull(), F.lit("only_snapshot"))
              .when((F.col("tuples") == 1) & F.coalesce(F.col("any_equal"), F.lit(False)), F.lit("same"))
              .otherwise(F.lit("differs")))
    s = per.select("object_id", "tuples", "any_equal", F.lit(True).alias("s"))
    f = feed.select("object_id", F.lit(True).alias("f"))
    return s.join(f, "object_id", "full").select("object_id", status.alias("status"))
