"""Report queries of the snapshot chain, each a function of ``(spark, root)``.

``root`` is a folder holding the raw tables as ``<name>.parquet``. Every function builds a
lazy DataFrame over the whole tables; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import grading, metrics
from tessera.operators import features as feat
from tessera.plans.chain import SnapshotChain
from tessera.session import cut_lineage
from tessera.sources import pages as pg
from tessera.sources.tables import read_table
from tessera.spec import SPEC


def feature_service_scan(spark: SparkSession, root: str) -> DataFrame:
    """One successful response per run page: the latest landing, body unchanged."""
    return SnapshotChain(spark, root).landed.select("run_id", "page_no", "page_id", "requested_at", "body")


def bronze_envelope_parse(spark: SparkSession, root: str) -> DataFrame:
    """Status (corrupt, error, no_features, empty, ok) and feature count of each landed page."""
    return SnapshotChain(spark, root).envelopes


def empty_batch_gate(spark: SparkSession, root: str) -> DataFrame:
    """PASS or FAIL per attempted run, with the reason of a failure."""
    return SnapshotChain(spark, root).gate


def run_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest row per successful run."""
    return SnapshotChain(spark, root).manifest


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    """The newest successful run and its record count; fails when none succeeded."""
    return SnapshotChain(spark, root).latest


def explode_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of the features array of every landed page of a successful run."""
    return feat.explode_features(SnapshotChain(spark, root).elements)


def flatten_features(spark: SparkSession, root: str) -> DataFrame:
    """Every feature of successful runs as typed chapter columns; no row is dropped or fails."""
    return feat.flatten_features(SnapshotChain(spark, root).elements)


def scope_filter(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows whose state is exactly one of the product's states."""
    return feat.flatten_features(SnapshotChain(spark, root).in_scope)


def repeated_pages(spark: SparkSession, root: str) -> DataFrame:
    """Run pages fetched or landed more than once, for landing audits."""
    return pg.repeated_pages(read_table(spark, root, "source_pages"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Expected attribute keys missing from a run, and unexpected keys present in it."""
    c = SnapshotChain(spark, root)
    return feat.schema_drift(c.elements, c.successful, c.spec)


def invalid_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """The hard coordinate rule evaluated on every in-scope row."""
    return grading.invalid_coordinate_flags(SnapshotChain(spark, root).in_scope)


def missing_city(spark: SparkSession, root: str) -> DataFrame:
    """The soft city rule evaluated on every in-scope row."""
    return grading.missing_city_flags(SnapshotChain(spark, root).in_scope)


def graded_features(spark: SparkSession, root: str) -> DataFrame:
    """Every in-scope row of every successful run with its outcome: OK, WARNING or QUARANTINE."""
    return SnapshotChain(spark, root).graded.select(*grading.GRADED_COLUMNS)


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """The Quarantine layer: rejected in-scope rows with their reason, for all successful runs."""
    return SnapshotChain(spark, root).quarantine()


def valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """In-scope rows passing the hard rule: the exact complement of the Quarantine rows."""
    return SnapshotChain(spark, root).valid()


def dq_grading(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows: valid rows with status, warning list and ingest audit columns."""
    return SnapshotChain(spark, root).silver()


def quarantine_raw_payload(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows with the rejected element's source text."""
    c = SnapshotChain(spark, root, extras=("raw_feature",))
    return c.quarantine(keep=("raw_feature",)).drop("ingest_timestamp")


def coordinate_defect_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per run, coordinate defects counted by axis and kind."""
    return grading.coordinate_defects(SnapshotChain(spark, root).in_scope)


def gold_projection(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the latest run in the v1 consumer columns, stamped with the publish audit."""
    c = SnapshotChain(spark, root)
    return grading.gold_projection(c.latest_chain.silver(), c.clock)


def _counts(c: SnapshotChain) -> DataFrame:
    return metrics.outcome_counts(c.graded, c.successful, c.spec)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and rows quarantined for every successful run."""
    return metrics.row_counts(_counts(SnapshotChain(spark, root)))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per status for every successful run, zero for an absent status."""
    return metrics.status_counts(_counts(SnapshotChain(spark, root)))


def non_empty_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per successful run, whether any row passed and its Silver may be published."""
    return metrics.non_empty_gate(_counts(SnapshotChain(spark, root)))


def gold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Total, OK and WARNING rows of the published table in one row."""
    return metrics.gold_metrics(gold_projection(spark, root))


def count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per run, whether every in-scope row landed in exactly one of Silver and Quarantine."""
    c = SnapshotChain(spark, root)
    rows = cut_lineage(c.graded.select(*grading.GRADED_COLUMNS))  # parsed once, read by both layers
    return metrics.count_reconciliation(rows, grading.silver_rows(rows, c.clock), grading.quarantine_rows(rows, c.clock), c.successful)


def warning_breakdown_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per run and state, rows by outcome."""
    return metrics.state_breakdown(SnapshotChain(spark, root).graded)


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per-run quarantine and warning rates and their change from the previous run."""
    return metrics.quality_trend(_counts(SnapshotChain(spark, root)))


def quarantine_rate_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose quarantine rate jumps well above the preceding runs' baseline."""
    return metrics.quarantine_rate_anomaly(quality_trend(spark, root))
