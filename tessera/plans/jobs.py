"""Batch jobs that write the product's layers: Bronze, manifests, Silver, Quarantine, Gold.

Layout under one output folder ``out``::

    bronze/pages/run_id=<run>/          landed pages, body text unchanged
    bronze/manifest/run_id=<run>/       one row per run that passed the gate (written last)
    silver/                             valid rows of the latest refined run (replaced)
    silver_history/ingest_run_id=<run>/ valid rows of every refined run
    quarantine/ingest_run_id=<run>/     rejected rows of each run
    metrics/run_id=<run>/               the run's four counts and execution time
    gold/<version>/                     published consumer table

Runs are partitions, so a job reads only the runs it needs (partition pruning) and rewrites
only the partitions it owns. Parquet has no transactions: gates run before any write,
Quarantine is written before Silver, and the manifest is written last so that it marks a
complete run. One writer per output folder is assumed.

The ``(spark, root)`` functions at the end run a job in a new folder under the session's
checkpoint folder and return what the job wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import changefeed as cf
from tessera.operators import checks, grading, metrics
from tessera.plans.chain import SnapshotChain, job_clock
from tessera.session import scratch_folder
from tessera.sources import pages as pg
from tessera.sources.envelope import with_envelope_status
from tessera.sources.tables import read_table
from tessera.spec import GOLD_V1_COLUMNS, SPEC, ProductSpec

log = logging.getLogger(__name__)

PAGES_DDL = ("run_id string, page_no int, page_id bigint, requested_at timestamp, body string, "
             "parse_status string, feature_count bigint")
MANIFEST_DDL = ("run_id string, ingest_timestamp_utc timestamp, record_count bigint, source string, "
                "states array<string>")
MANIFEST_DDL_COLUMNS = ["run_id", "ingest_timestamp_utc", "record_count", "source", "states"]
SILVER_EXTRA = ("object_id",)
REFINE_COLUMNS = ["chapter_id", "chapter_name", "city", "state", "longitude", "latitude",
                  "dq_status", "dq_warnings", "ingest_run_id", "ingest_timestamp"]


class GateError(RuntimeError):
    """A batch gate failed; nothing downstream of it was written."""


# --- file-system helpers (metadata only) -----------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column=<value>`` sub-folders of ``path`` that hold a committed write.

    Partitioned writes move partition folders into place when the job commits; a folder
    written directly is committed once its ``_temporary`` folder is gone.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(column + "="):
            if not fs.exists(st.getPath().suffix("/_temporary")):
                out.append(name.split("=", 1)[1])
    return sorted(out)


def _read_partitioned(spark: SparkSession, path: str, ddl: str, column: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).option("basePath", path).parquet(path)


def _overwrite_partition(df: DataFrame, root: str, column: str, value: str) -> None:
    """Replace one partition folder, even with no rows (so stale rows are cleared)."""
    df.drop(column).write.mode("overwrite").parquet(f"{root}/{column}={value}")


# --- ingest -----------------------------------------------------------------------------

def bronze_ingest_job(spark: SparkSession, root: str, out: str, spec: ProductSpec = SPEC,
                      strict: bool = False, chain: SnapshotChain | None = None,
                      again: Collection[str] = ()) -> DataFrame:
    """Land each attempted run's pages in Bronze, gate each run, then write its manifest.

    A run with a manifest is complete and is neither re-landed nor re-gated, unless ``again``
    names it because more of its pages came in. All others, failed ones included, are landed
    anew with every page known by now. Returns the manifests written by this call.
    """
    chain = chain or SnapshotChain(spark, root, spec)
    complete = successful_runs(spark, out)
    done = sorted(complete - set(again))
    runs = chain.ingest_runs.filter(~F.col("run_id").isin(*done)) if done else chain.ingest_runs
    pending = runs.select("run_id")
    landed = with_envelope_status(chain.landed.join(F.broadcast(pending), "run_id", "left_semi"),
                                  spread_by=("run_id",))
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(f"{out}/bronze/pages"))
    # Gate what was landed, from the stored pages' status columns (no body is read again).
    stored = (read_pages(spark, out).select("run_id", "page_no", "parse_status", "feature_count")
              .join(F.broadcast(pending), "run_id", "left_semi"))
    gate = pg.run_gate(stored, runs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        failed = gate.filter(F.col("verdict") == "FAIL").select("run_id", "reason").collect()
        for row in failed:
            log.error("run %s failed its batch gate: %s", row["run_id"], row["reason"])
        manifest = pg.run_manifest(gate, runs)
        (manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(f"{out}/bronze/manifest"))
        for run in complete.intersection(r["run_id"] for r in failed):
            _overwrite_partition(manifest.limit(0), f"{out}/bronze/manifest", "run_id", run)
        if strict and failed:
            raise GateError(f"{len(failed)} run(s) failed the batch gate")
    finally:
        gate.unpersist()
    written = _read_partitioned(spark, f"{out}/bronze/manifest", MANIFEST_DDL, "run_id")
    return written.join(F.broadcast(pending), "run_id", "left_semi").select(*MANIFEST_DDL_COLUMNS)


def bronze_from_chain(spark: SparkSession, chain: SnapshotChain, out: str, again: Collection[str] = ()) -> DataFrame:
    """``bronze_ingest_job`` over the landed pages of an existing chain (e.g. streamed pages)."""
    return bronze_ingest_job(spark, chain.root, out, chain.spec, chain=chain, again=again)


def read_pages(spark: SparkSession, out: str) -> DataFrame:
    """The landed pages of all runs."""
    return _read_partitioned(spark, f"{out}/bronze/pages", PAGES_DDL, "run_id")


def read_manifest(spark: SparkSession, out: str) -> DataFrame:
    return _read_partitioned(spark, f"{out}/bronze/manifest", MANIFEST_DDL, "run_id").select(*MANIFEST_DDL_COLUMNS)


def successful_runs(spark: SparkSession, out: str) -> set[str]:
    """Runs with a manifest row; a run that failed after late pages has an empty manifest."""
    return {r["run_id"] for r in read_manifest(spark, out).select("run_id").collect()}


def latest_manifest_run(spark: SparkSession, out: str) -> str:
    runs = successful_runs(spark, out)
    if not runs:
        raise GateError("no successful run in Bronze")
    return max(runs)


# --- refine -----------------------------------------------------------------------------

def bronze_chain(spark: SparkSession, root: str, out: str, run_ids: list[str] | None,
                  clock: dt.datetime, spec: ProductSpec, spread_by: tuple[str, ...] = (), extras: tuple[str, ...] = ()) -> SnapshotChain:
    """A snapshot chain reading stored Bronze pages of ``run_ids`` (partition-pruned)."""
    pages = read_pages(spark, out)
    if run_ids is not None:
        pages = pages.filter(F.col("run_id").isin(*run_ids))
    chain = SnapshotChain(spark, root, spec, clock, pages=pages.withColumn("http_status", F.lit(200)),
                          spread_by=spread_by, extras=extras)
    manifest_runs = read_manifest(spark, out).select("run_id")
    chain.__dict__["successful"] = manifest_runs if run_ids is None else manifest_runs.filter(
        F.col("run_id").isin(*run_ids))
    chain.__dict__["gate"] = chain.successful.withColumn("verdict", F.lit("PASS"))
    return chain


def refine_job(spark: SparkSession, root: str, out: str, run_id: str | None = None,
               clock: dt.datetime | None = None, spec: ProductSpec = SPEC) -> DataFrame:
    """Grade one run's Bronze (default: the latest successful run) into Silver and Quarantine.

    Bronze is parsed once: the graded rows are persisted and both outputs are filters over
    them. Quarantine's partition for the run is replaced (cleared when there are no
    rejects), then Silver is replaced, the run's state coverage is stored (with an alert
    for a missing required state), and finally the run's metrics row is written.
    """
    started = time.monotonic()
    clock = clock or job_clock()
    run_id = run_id or latest_manifest_run(spark, out)
    chain = bronze_chain(spark, root, out, [run_id], clock, spec)
    graded = chain.graded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = grading.quarantine_rows(graded, clock, spec, keep=("object_id",))
        _overwrite_partition(quarantine, f"{out}/quarantine", "ingest_run_id", run_id)
        silver = grading.silver_rows(graded, clock, spec, keep=SILVER_EXTRA)
        silver.write.mode("overwrite").parquet(f"{out}/silver")
        _overwrite_partition(silver, f"{out}/silver_history", "ingest_run_id", run_id)
        counts = metrics.outcome_counts(graded, chain.successful, spec).collect()
        _record_coverage(spark, root, out, graded, chain.successful)
    finally:
        graded.unpersist()
    elapsed = max(1, int((time.monotonic() - started) * 1000))
    _write_metrics(spark, out, counts, {run_id: elapsed})
    return spark.read.parquet(f"{out}/silver").select(*REFINE_COLUMNS)


def _record_coverage(spark: SparkSession, root: str, out: str, graded: DataFrame,
                     runs: DataFrame) -> None:
    """Write each graded run's state coverage and raise an alert (a log error) per ALERT row."""
    coverage = checks.state_coverage(graded, runs, read_table(spark, root, "state_bounds"))
    (coverage.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(f"{out}/coverage"))
    stored = spark.read.option("basePath", f"{out}/coverage").parquet(f"{out}/coverage")
    alerts = stored.join(F.broadcast(runs.select("run_id")), "run_id", "left_semi")
    for row in alerts.filter(F.col("status") == "ALERT").collect():
        log.error("state coverage alert: run %s has no %s rows", row["run_id"], row["state"])


def _write_metrics(spark: SparkSession, out: str, counts, elapsed_ms: dict[str, int]) -> None:
    rows = [(r["run_id"], r["rows_in"], r["rows_ok"], r["rows_warning"], r["rows_quarantined"],
             elapsed_ms[r["run_id"]]) for r in counts]
    df = spark.createDataFrame(rows, METRICS_DDL)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(f"{out}/metrics"))


METRICS_DDL = ("run_id string, rows_in bigint, rows_ok bigint, rows_warning bigint, "
               "rows_quarantined bigint, execution_ms bigint")


def read_metrics(spark: SparkSession, out: str) -> DataFrame:
    return _read_partitioned(spark, f"{out}/metrics", METRICS_DDL, "run_id").select(
        "run_id", "rows_in", "rows_ok", "rows_warning", "rows_quarantined", "execution_ms")


def backfill_job(spark: SparkSession, root: str, out: str, clock: dt.datetime | None = None,
                 spec: ProductSpec = SPEC, again: Collection[str] = (), at_once: int = 30) -> None:
    """Grade every successful run that has no metrics row yet, ``at_once`` runs at a time.

    Silver history and Quarantine are written with dynamic partition overwrite, so only the
    graded runs' partitions are replaced; runs without rejects get an empty Quarantine
    partition. The metrics rows are written last and mark their runs as done, so a job that
    stops keeps them and a restart grades the others. Runs in ``again`` are graded anew; where
    such a run no longer passes the gate, its rows are cleared.
    """
    clock = clock or job_clock()
    done = {r["run_id"] for r in read_metrics(spark, out).select("run_id").collect()}
    passed = successful_runs(spark, out)
    todo = sorted(passed - (done - set(again)))
    withdrawn = sorted(done - passed)
    if withdrawn:
        _grade_runs(spark, root, out, [], withdrawn, clock, spec)
    for i in range(0, len(todo), at_once):
        _grade_runs(spark, root, out, todo[i:i + at_once], [], clock, spec)


def _grade_runs(spark: SparkSession, root: str, out: str, todo: list[str], withdrawn: list[str],
                clock: dt.datetime, spec: ProductSpec) -> None:
    """Grade the runs ``todo`` in one Spark job, and clear the rows of runs that were withdrawn.

    Tasks measure the time that each run's pages take to parse. A run's time is the share of this
    job's wall-clock time that it had of all parsing (at least 1 ms).
    """
    started = time.monotonic()
    chain = bronze_chain(spark, root, out, todo, clock, spec, spread_by=("run_id",), extras=("parse_ns",))
    graded = chain.graded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = grading.quarantine_rows(graded, clock, spec, keep=("object_id",))
        (quarantine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingest_run_id").parquet(f"{out}/quarantine"))
        silver = grading.silver_rows(graded, clock, spec, keep=SILVER_EXTRA)
        (silver.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingest_run_id").parquet(f"{out}/silver_history"))
        counts = metrics.outcome_counts(graded, chain.successful, spec).collect()
        parsing = dict(graded.groupBy("run_id").agg(F.sum("parse_ns")).collect())
        _record_coverage(spark, root, out, graded, chain.successful)
    finally:
        graded.unpersist()
    no_rejects, no_rows = quarantine.limit(0), silver.limit(0)
    no_metrics = spark.createDataFrame([], METRICS_DDL)
    emptied = [(no_metrics, "metrics", "run_id", run) for run in withdrawn]
    emptied += [(no_rejects, "quarantine", "ingest_run_id", run) for run in withdrawn]
    emptied += [(no_rows, "silver_history", "ingest_run_id", run) for run in withdrawn]
    emptied += [(no_rejects, "quarantine", "ingest_run_id", r["run_id"]) for r in counts if r["rows_quarantined"] == 0]
    emptied += [(no_rows, "silver_history", "ingest_run_id", r["run_id"]) for r in counts if r["rows_ok"] + r["rows_warning"] == 0]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda e: _overwrite_partition(e[0], f"{out}/{e[1]}", *e[2:]), emptied))
    total_ms = max(1, int((time.monotonic() - started) * 1000))
    total_ns = sum(parsing.values()) or 1
    elapsed = {r["run_id"]: max(1, round(total_ms * parsing.get(r["run_id"], 0) / total_ns)) for r in counts}
    _write_metrics(spark, out, counts, elapsed)


# --- publish ----------------------------------------------------------------------------

def publish_job(spark: SparkSession, out: str, version: str = "v1", clock: dt.datetime | None = None,
                spec: ProductSpec = SPEC) -> DataFrame:
    """Replace Gold at its version path with the projection of Silver; fail on empty Silver."""
    clock = clock or job_clock()
    silver = spark.read.parquet(f"{out}/silver")
    if silver.isEmpty():
        raise GateError("Silver is empty; Gold was left unchanged")
    gold = grading.gold_projection(silver, clock, spec)
    gold.write.mode("overwrite").parquet(f"{out}/gold/{version}")
    published = spark.read.parquet(f"{out}/gold/{version}")
    m = metrics.gold_metrics(published, spec).first()
    log.info("published %s: total=%s ok=%s warning=%s", version, m["total"], m["ok"], m["warning"])
    return published


def publish_version_job(spark: SparkSession, root: str, out: str, version: str,
                        clock: dt.datetime | None = None, spec: ProductSpec = SPEC) -> DataFrame:
    """Publish Silver under a contract version's columns, in contract position order.

    Refuses to overwrite an existing version whose columns would be dropped or retyped,
    and checks the output schema against the contract before writing.
    """
    clock = clock or job_clock()
    contract = read_table(spark, root, "contract_columns").filter(
        (F.col("version") == version) & (F.col("product") == spec.product))
    cols = [r["column_name"] for r in contract.dropDuplicates(["position"]).orderBy("position")
            .select("column_name").collect()]
    silver = spark.read.parquet(f"{out}/silver")
    if silver.isEmpty():
        raise GateError("Silver is empty; Gold was left unchanged")
    df = grading.gold_projection(silver, clock, spec, keep=tuple(
        c for c in cols if c not in GOLD_V1_COLUMNS)).select(*cols)
    report = checks.contract_check(spark, df.limit(0), contract, version)
    bad = report.filter(~F.col("type_ok") | ~F.col("present")).count()
    if bad:
        raise GateError(f"output schema does not match contract {version}")
    target = f"{out}/gold/{version}"
    if exists(spark, target):
        old = {f.name: f.dataType.simpleString() for f in spark.read.parquet(target).schema.fields}
        new = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        broken = [c for c, t in old.items() if new.get(c) != t]
        if broken:
            raise GateError(f"refusing to overwrite {version}: would drop or retype {broken}")
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def merge_edits_into_gold(spark: SparkSession, root: str, out: str, clock: dt.datetime | None = None,
                          spec: ProductSpec = SPEC) -> DataFrame:
    """Upsert change-feed edits made after the latest snapshot into a new Gold table.

    Per object, the last known-op edit made after the snapshot run started wins: a delete
    removes the object's rows, an add or update replaces them with one row graded by the
    snapshot rules (an invalid point leaves the object out of Gold). Objects without such
    edits keep their snapshot rows. Written to ``gold/v1_merged`` as a new table.
    """
    from tessera.functions.rules import invalid_coordinates, missing_city

    clock = clock or job_clock()
    run_id = latest_manifest_run(spark, out)
    started = (read_table(spark, root, "ingest_runs").filter(F.col("run_id") == run_id)
               .select("started_at"))
    silver = spark.read.parquet(f"{out}/silver")
    edits = cf.dedup_edits(read_table(spark, root, "chapter_edits"))
    recent = edits.join(F.broadcast(started), F.col("edited_at") > F.col("started_at"), "left_semi")
    last = cf.object_summary(cf.flat_edits(recent)).filter(F.col("last").isNotNull())
    touched = last.select("object_id")
    kept = (silver.join(touched, "object_id", "left_anti")
            .select("object_id", "chapter_id", "chapter_name", "city", "state", "longitude", "latitude",
                    "dq_status", "dq_warnings", F.lit(None).cast("bigint").alias("last_edit_id")))
    upserts = (last.filter(F.col("last.nop") != "delete")
               .select("object_id", "last.chapter_id", "last.chapter_name", "last.city", "last.state",
                       "last.longitude", "last.latitude", F.col("last.edit_id").alias("last_edit_id"))
               .filter(F.col("state").isin(*spec.scope) & ~invalid_coordinates(spec=spec)))
    warned = missing_city(spec=spec)
    upserts = upserts.select(
        "object_id", "chapter_id", "chapter_name", "city", "state", "longitude", "latitude",
        F.when(warned, F.lit(spec.status_warning)).otherwise(F.lit(spec.status_ok)).alias("dq_status"),
        F.array_compact(F.array(F.when(warned, F.lit(spec.missing_city_code)))).alias("dq_warnings"),
        "last_edit_id")
    merged = (kept.unionByName(upserts)
              .withColumns({"published_timestamp": F.lit(clock).cast("timestamp"),
                            "data_product": F.lit(spec.product),
                            "source": F.when(F.col("last_edit_id").isNull(), F.lit("snapshot"))
                            .otherwise(F.lit("edit"))}))
    target = f"{out}/gold/v1_merged"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --- (spark, root) entry points ---------------------------------------------------------

def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land every run's pages and write manifests for runs passing the gate."""
    return bronze_ingest_job(spark, root, scratch_folder(spark, "ingest"))


def refine_latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, then refine the latest successful run into Silver and its Quarantine partition."""
    out = scratch_folder(spark, "refine")
    bronze_ingest_job(spark, root, out)
    return refine_job(spark, root, out)


def publish_gold(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, refine the latest run, then publish Gold v1 from Silver."""
    out = scratch_folder(spark, "publish")
    bronze_ingest_job(spark, root, out)
    refine_job(spark, root, out)
    return publish_job(spark, out)


def daily_product_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily chain: ingest and gate, refine the newest successful run, publish v1."""
    out = scratch_folder(spark, "daily")
    clock = job_clock()
    bronze_ingest_job(spark, root, out)
    refine_job(spark, root, out, clock=clock)
    return publish_job(spark, out, clock=clock)


def refine_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Grade every successful run, writing per-run Silver history, Quarantine and metrics."""
    out = scratch_folder(spark, "backfill")
    bronze_ingest_job(spark, root, out)
    backfill_job(spark, root, out)
    return graded_from_layers(spark, out)


def graded_from_layers(spark: SparkSession, out: str, spec: ProductSpec = SPEC) -> DataFrame:
    """Graded rows rebuilt from the written Silver history and Quarantine partitions."""
    s = spark.read.option("basePath", f"{out}/silver_history").parquet(f"{out}/silver_history")
    q = spark.read.option("basePath", f"{out}/quarantine").parquet(f"{out}/quarantine")
    cols = ["page_no", "position", "object_id", "chapter_id", "chapter_name", "city", "state",
            "longitude", "latitude"]
    return (s.select(F.col("ingest_run_id").alias("run_id"), *cols, F.col("dq_status").alias("outcome"))
            .unionByName(q.select(F.col("ingest_run_id").alias("run_id"), *cols,
                                  F.lit(spec.status_quarantine).alias("outcome"))))


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table after grading every successful run."""
    out = scratch_folder(spark, "metrics")
    bronze_ingest_job(spark, root, out)
    backfill_job(spark, root, out)
    return read_metrics(spark, out)


def versioned_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish v1, then the latest run as contract v2 beside it; v1 is left untouched."""
    out = scratch_folder(spark, "versions")
    bronze_ingest_job(spark, root, out)
    refine_job(spark, root, out)
    publish_job(spark, out, "v1")
    return publish_version_job(spark, root, out, "v2")


def gold_merge_from_edits(spark: SparkSession, root: str) -> DataFrame:
    """Publish v1 Gold for the latest run, then upsert the later change-feed edits into it."""
    out = scratch_folder(spark, "merge")
    bronze_ingest_job(spark, root, out)
    refine_job(spark, root, out)
    publish_job(spark, out, "v1")
    return merge_edits_into_gold(spark, root, out)
