"""Analysis queries over snapshots, publishes and the change feed: ``(spark, root)`` functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.rules import in_scope, outcome
from tessera.functions.time import seconds_between, utc_date
from tessera.operators import approx, changefeed as cf, graph, history, publishing, spatial
from tessera.operators import metrics, checks, recovery
from tessera.operators import dedup as dd
from tessera.plans.chain import SnapshotChain
from tessera.sources.tables import read_table


# snapshot histories
def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Objects added, removed or changed between consecutive successful runs."""
    c = SnapshotChain(spark, root)
    return history.snapshot_diff(c.valid(), c.successful)


def snapshot_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of consecutive runs in which an object kept the same values."""
    c = SnapshotChain(spark, root)
    return history.snapshot_history_scd2(c.valid(), c.successful)


def chapter_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per business key, the first and last successful runs it appears in."""
    c = SnapshotChain(spark, root)
    return history.first_last_seen(c.in_scope, c.latest_run_id)


def key_churn(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of runs in which an object vanishes from the snapshots and then returns."""
    c = SnapshotChain(spark, root)
    return history.key_churn(c.in_scope, c.successful)


def key_instability(spark: SparkSession, root: str) -> DataFrame:
    """Keys shared by several objects, and objects whose key changes between runs."""
    return history.key_instability(SnapshotChain(spark, root).in_scope)


def quality_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Objects whose outcome got worse from the previous successful run to the latest."""
    c = SnapshotChain(spark, root)
    runs = [r for r, _ in c.newest_successful(2)]
    recent = c.restricted(runs)
    return history.quality_regressions(recent.graded, recent.successful)


def quarantine_point_recovery(spark: SparkSession, root: str) -> DataFrame:
    """For every quarantined row, the object's last valid point from an earlier run."""
    return recovery.point_recovery(SnapshotChain(spark, root).graded)


def unpublished_chapters(spark: SparkSession, root: str) -> DataFrame:
    """Every object ever seen that the latest run does not publish, why, and since when."""
    c = SnapshotChain(spark, root)
    graded = F.when(in_scope(spec=c.spec), outcome(spec=c.spec))
    return recovery.unpublished(c.elements.withColumn("outcome", graded), c.latest_run_id, c.spec)


def quarantine_trend_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Each run's rejected rows by reason, and their change from the run before."""
    c = SnapshotChain(spark, root)
    return recovery.quarantine_trend(c.in_scope, c.quarantine(), c.successful)


# spatial
def _latest_valid(c: SnapshotChain) -> DataFrame:
    return c.latest_chain.valid()


def grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Published rows and distinct keys per one-degree grid cell."""
    c = SnapshotChain(spark, root)
    return spatial.grid_density(c.latest_chain.silver())


def duplicate_locations(spark: SparkSession, root: str) -> DataFrame:
    """Exact points shared by more than one published object of the latest run."""
    return spatial.duplicate_locations(_latest_valid(SnapshotChain(spark, root)))


def nearest_chapter(spark: SparkSession, root: str) -> DataFrame:
    """Nearest other published object of every published object of the latest run."""
    v = _latest_valid(SnapshotChain(spark, root)).filter(F.col("object_id").isNotNull())
    points = (v.groupBy("object_id").agg(F.min(F.struct("longitude", "latitude")).alias("p"))
              .select("object_id", "p.longitude", "p.latitude"))
    return spatial.nearest_other_object(points)


def city_imputation(spark: SparkSession, root: str) -> DataFrame:
    """For warned rows, the city of the nearest clean row of the same state."""
    c = SnapshotChain(spark, root)
    return spatial.city_suggestions(c.latest_chain.silver())


def location_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Regional k-means clusters of the latest published points."""
    c = SnapshotChain(spark, root)
    gold = c.latest_chain.silver(keep=("object_id",))
    return spatial.location_clusters(gold.select("ingest_run_id", "page_no", "position", "object_id",
                                                 "chapter_id", "state", "longitude", "latitude"))


def duplicate_chapter_groups(spark: SparkSession, root: str) -> DataFrame:
    """Objects linked, directly or transitively, by a shared key or an exact point."""
    return graph.linked_object_groups(SnapshotChain(spark, root).valid())


def name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Normalised chapter names held by more than one business key."""
    c = SnapshotChain(spark, root)
    return dd.name_duplicates(c.latest_chain.silver())


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One published row per business key, preferring clean rows and the highest object id."""
    c = SnapshotChain(spark, root)
    return dd.dedup_by_key(c.latest_chain.silver(keep=("object_id",)), c.clock, c.spec)


# approximate
def approx_distinct_chapters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct business keys per run and state, from HLL sketches."""
    s = SnapshotChain(spark, root).in_scope
    return (approx.approx_distinct(s, ["run_id", "state"], "chapter_id")
            .select("run_id", "state", F.col("estimate").alias("approx_chapters")))


def approx_coordinate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate coordinate quantiles per state and axis of the latest published rows."""
    v = _latest_valid(SnapshotChain(spark, root))
    axes = v.select("state", F.explode(F.array(
        F.struct(F.lit("longitude").alias("axis"), F.col("longitude").alias("v")),
        F.struct(F.lit("latitude").alias("axis"), F.col("latitude").alias("v")))).alias("a"))
    return approx.approx_quantiles(axes.select("state", "a.axis", "a.v"), ["state", "axis"], "v",
                                   [0.01, 0.25, 0.5, 0.75, 0.99]).select("state", "axis", "q", "value")


def approx_hot_objects(spark: SparkSession, root: str) -> DataFrame:
    """Heavily edited objects of the change feed: those with over a hundredth of all edits."""
    return (approx.heavy_hitters(read_table(spark, root, "chapter_edits"), "object_id", 0.01)
            .withColumnRenamed("n", "est_edits"))


def edit_delivery_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of change-feed delivery delay per day of edit time."""
    e = cf.dedup_edits(read_table(spark, root, "chapter_edits"))
    d = e.select(utc_date("edited_at").alias("day"),
                 seconds_between("received_at", "edited_at").alias("delay"))
    return (approx.approx_quantiles(d, ["day"], "delay", [0.5, 0.9, 0.99, 0.999])
            .select("day", "q", F.col("value").alias("delay_seconds")))


# publish audits
def _pub(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "ingest_runs"), read_table(spark, root, "publish_events")


def freshness_sla(spark: SparkSession, root: str) -> DataFrame:
    """Each day of the period judged against the 06:00 UTC publish deadline."""
    runs, pubs = _pub(spark, root)
    return publishing.freshness_sla(runs, pubs)


def sla_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Days met, late and missed per calendar month, and the share met."""
    return publishing.sla_monthly_summary(freshness_sla(spark, root))


def publish_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from a run's start to each publish of that run."""
    runs, pubs = _pub(spark, root)
    return publishing.publish_latency(runs, pubs)


def publish_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each publish traced to its run, the run's verdict and its record count."""
    c = SnapshotChain(spark, root)
    return publishing.publish_lineage(read_table(spark, root, "publish_events"), c.gate, c.manifest)


def contract_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Column changes between consecutive contract versions, and whether each breaks consumers."""
    return publishing.contract_version_diff(read_table(spark, root, "contract_columns"))


def run_health_report(spark: SparkSession, root: str) -> DataFrame:
    """One operational row per attempted run: gate, quality counts, CA coverage, publish and SLA."""
    c = SnapshotChain(spark, root)
    runs, pubs = _pub(spark, root)
    counts = metrics.outcome_counts(c.graded, c.successful, c.spec)
    coverage = checks.state_coverage(c.in_scope, c.successful, read_table(spark, root, "state_bounds"))
    return publishing.run_health(runs, c.gate, counts, coverage, pubs, publishing.freshness_sla(runs, pubs))


def quality_review_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of warned and quarantined rows for manual review.

    Each row is kept when a seeded 64-bit hash of its key falls below ``fraction``, so the
    same seed gives the same rows however the data is partitioned.
    """
    g = SnapshotChain(spark, root).graded.filter(F.col("outcome").isin("WARNING", "QUARANTINE"))
    u = (F.pmod(F.xxhash64(F.lit(seed), "run_id", "page_no", "position"), F.lit(1 << 53))
         / F.lit(float(1 << 53)))
    return (g.filter(u < F.lit(fraction))
            .select("run_id", "page_no", "position", "chapter_id", "city", "longitude", "latitude", "outcome"))


def snapshot_vs_feed_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot versus the state built from the change feed, object by object."""
    c = SnapshotChain(spark, root)
    feed = cf.current_state(cf.flat_edits(cf.dedup_edits(read_table(spark, root, "chapter_edits"))))
    return history.reconcile_snapshot_with_feed(c.latest_chain.in_scope, feed, c.spec)
