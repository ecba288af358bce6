"""Structured Streaming jobs over the change feed and the landed source pages.

Every stream reads its table as a file stream, is checkpointed, and writes through
``foreachBatch`` into folders keyed by the micro-batch id. Spark replays an unfinished batch
with the same id and the same rows after a restart, and each batch overwrites only its own
folder, so a replay rewrites identical files: nothing is lost or repeated.

Redelivered change-feed messages are dropped by ``edit_id``. Files may arrive in any order, so
there is no watermark that could discard late edits; the ids seen so far are kept in RocksDB
on disk, partitioned over the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import changefeed as cf
from tessera.plans import jobs
from tessera.plans.chain import job_clock
from tessera.session import scratch_folder
from tessera.sources.tables import read_table
from tessera.spec import SPEC, ProductSpec

STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Compressed bytes of new files that one micro-batch takes, about.
BATCH_BYTES = 1_000_000_000


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of files) as a stream.

    Batches are bounded by bytes, not by files: each has a fixed cost, which a feed of many small files
    would pay for every one of them.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if jobs.exists(spark, path) and not _is_dir(spark, path):
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return stream.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = jobs._fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def _run(stream: DataFrame, checkpoint: str, handler, mode: str = "append") -> None:
    """Process all of the stream that is there, with state kept on disk."""
    conf = stream.sparkSession.conf
    before = conf.get(STORE_KEY)
    conf.set(STORE_KEY, DISK_STORE)  # a query keeps the setting that it starts with
    try:
        q = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finally:
        conf.set(STORE_KEY, before)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if not jobs.exists(spark, path):
        return spark.createDataFrame([], ddl + ", batch_id bigint")
    return spark.read.option("basePath", path).parquet(path)


def deduplicated_edits(spark: SparkSession, root: str) -> DataFrame:
    """The change feed as a stream, with redelivered copies dropped however late they come."""
    schema = read_table(spark, root, "chapter_edits").schema
    return table_stream(spark, root, "chapter_edits", schema).dropDuplicates(["edit_id"])


# --- hourly edit counts -----------------------------------------------------------------

def edits_hourly_window_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Streaming count of distinct edits per UTC hour of edit time and normalised op.

    Aggregation state is one row per hour and op, so no watermark is needed on edit time
    and an edit is counted in its window however late it arrives. Each batch emits the
    windows it changed; the latest emitted row per window is the current count.
    """
    edits = deduplicated_edits(spark, root)
    counts = (edits.groupBy(F.window("edited_at", "1 hour"), cf.normalized_op("op").alias("op"))
              .agg(F.count(F.lit(1)).alias("edits")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "op", "edits")
         .write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}"))

    _run(counts, f"{out}/_checkpoint", write, "update")
    updates = _batches(spark, f"{out}/updates",
                       "window_start timestamp, window_end timestamp, op string, edits bigint")
    latest = Window.partitionBy("window_start", "op").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
            .select("window_start", "window_end", "op", "edits"))


# --- current state ----------------------------------------------------------------------

STATE_DDL = ("object_id bigint, last struct<nop:string, edit_id:bigint, edited_at:timestamp, "
             "chapter_id:string, chapter_name:string, city:string, state:string, longitude:double, "
             "latitude:double>, edits bigint")


def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold one batch of new (deduplicated) edits into the per-object state.

    State keeps the last known-op edit per object, deletes included (a tombstone), and the
    number of distinct edits, so an older edit arriving later never wins.
    """
    b = cf.object_summary(cf.flat_edits(batch)).select(
        "object_id", F.col("last").alias("b_last"), F.col("edits").alias("b_edits"))
    j = state.join(b, "object_id", "full")

    def key(c):
        return F.when(F.col(c).isNotNull(), F.struct(F.col(c + ".edited_at"), F.col(c + ".edit_id")))
    newer = F.coalesce(key("b_last") > key("last"), F.col("last").isNull())
    return j.select("object_id",
                    F.when(newer, F.col("b_last")).otherwise(F.col("last")).alias("last"),
                    (F.coalesce("edits", F.lit(0)) + F.coalesce("b_edits", F.lit(0))).alias("edits"))


def state_view(state: DataFrame) -> DataFrame:
    """Current-state rows from the state table: the last known-op edit per object, deletes removed."""
    return (state.filter(F.col("last").isNotNull() & (F.col("last.nop") != "delete"))
            .select("object_id", "last.chapter_id", "last.chapter_name", "last.city", "last.state",
                    "last.longitude", "last.latitude", F.col("last.edit_id").alias("last_edit_id"),
                    F.col("last.edited_at").alias("last_edited_at"), "edits"))


STATE_BUCKETS = 64


def _bucket(col: str = "object_id", buckets: int = STATE_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _state_index(spark: SparkSession, out: str, before: int | None = None) -> dict[int, int]:
    """``bucket -> version`` of the newest committed index (older than ``before`` if given)."""
    versions = [int(v) for v in jobs.partition_values(spark, f"{out}/state/index", "version")]
    if before is not None:
        versions = [v for v in versions if v < before]
    if not versions:
        return {}
    rows = spark.read.parquet(f"{out}/state/index/version={max(versions)}").collect()
    return {r["bucket"]: r["version"] for r in rows}


def _read_state(spark: SparkSession, out: str, index: dict[int, int], buckets) -> DataFrame:
    paths = [f"{out}/state/data/version={index[b]}/bucket={b}" for b in sorted(buckets) if b in index]
    if not paths:
        return spark.createDataFrame([], STATE_DDL)
    return spark.read.schema(STATE_DDL).parquet(*paths)


def chapter_state_stream_job(spark: SparkSession, root: str, out: str,
                             buckets: int = STATE_BUCKETS) -> DataFrame:
    """Keep the current-state table up to date from the change feed, rewriting only touched buckets.

    State rows are hashed into ``buckets`` by object id. Batch ``n`` reads, from the newest
    index older than ``n``, only the buckets its edits touch, merges the batch into them
    and writes them as version ``n``; it then writes index ``n`` (bucket -> version), which
    commits the batch. A replayed batch rebuilds the same files from the same inputs.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        index = _state_index(spark, out, before=batch_id)
        batch = batch.withColumn("bucket", _bucket(buckets=buckets)).persist()
        try:
            touched = [r[0] for r in batch.select("bucket").distinct().collect()]
            state = _read_state(spark, out, index, touched)
            merged = merge_state(state, batch.drop("bucket")).withColumn("bucket", _bucket(buckets=buckets))
            # One task per bucket: state rows have unique object ids, so buckets are even.
            (merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{out}/state/data/version={batch_id}"))
        finally:
            batch.unpersist()
        index.update({b: batch_id for b in touched})
        (spark.createDataFrame(sorted(index.items()), "bucket int, version bigint")
         .write.mode("overwrite").parquet(f"{out}/state/index/version={batch_id}"))

    _run(deduplicated_edits(spark, root), f"{out}/_checkpoint", write)
    index = _state_index(spark, out)
    return state_view(_read_state(spark, out, index, index.keys()))


# --- graded edits -----------------------------------------------------------------------

def edit_quality_stream_job(spark: SparkSession, root: str, out: str, spec: ProductSpec = SPEC) -> DataFrame:
    """Grade in-scope add and update edits as they arrive; quarantined ones also go to their own table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        graded = cf.edit_outcomes(cf.flat_edits(batch), spec).persist()
        graded.write.mode("overwrite").parquet(f"{out}/graded/batch_id={batch_id}")
        (graded.filter(F.col("outcome") == spec.status_quarantine)
         .withColumn("reason_code", F.lit(spec.invalid_coordinates_code))
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        graded.unpersist()

    _run(deduplicated_edits(spark, root), f"{out}/_checkpoint", write)
    return _batches(spark, f"{out}/graded", "edit_id bigint, object_id bigint, state string, city string, "
                    "longitude double, latitude double, outcome string").drop("batch_id")


# --- incremental refine -----------------------------------------------------------------

def incremental_refine_stream_job(spark: SparkSession, root: str, out: str,
                                  clock: dt.datetime | None = None) -> DataFrame:
    """Land source pages as they stream in; refine each run with all its pages known by the end.

    At the end of what the stream holds, the landed pages go through the batch gate and every
    successful run is graded (as in the backfill job). When a later call brings more pages of
    a run, that run is gated and graded again. The last landed batch that was refined is noted
    at the very end, so a call that stopped midway is made good by the next.
    """
    clock = clock or job_clock()
    schema = read_table(spark, root, "source_pages").schema

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/landing/batch_id={batch_id}")

    _run(table_stream(spark, root, "source_pages", schema), f"{out}/_checkpoint", land)
    landed = _batches(spark, f"{out}/landing", ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                        for f in schema.fields))
    refined = max(map(int, jobs.partition_values(spark, f"{out}/refined", "batch_id")), default=-1)
    news = landed.filter(F.col("batch_id") > refined).groupBy("run_id").agg(F.max("batch_id").alias("last")).collect()
    touched = [r["run_id"] for r in news if r["run_id"] is not None]
    from tessera.plans.chain import SnapshotChain
    chain = SnapshotChain(spark, root, clock=clock, pages=landed.drop("batch_id"))
    # Bronze and manifests from the streamed pages, then grading of every successful run.
    jobs.bronze_from_chain(spark, chain, out, touched)
    jobs.backfill_job(spark, root, out, clock, again=touched)
    if news:
        last = max(r["last"] for r in news)
        spark.range(1).write.mode("overwrite").parquet(f"{out}/refined/batch_id={last}")
    return jobs.graded_from_layers(spark, out)


def edits_hourly_window(spark: SparkSession, root: str) -> DataFrame:
    """Streaming count of distinct edits per UTC hour and operation, run to the end of the feed."""
    return edits_hourly_window_job(spark, root, scratch_folder(spark, "hourly"))


def chapter_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """The current-state table kept up to date from the change feed as a stream."""
    return chapter_state_stream_job(spark, root, scratch_folder(spark, "state"))


def edit_quality_stream(spark: SparkSession, root: str) -> DataFrame:
    """Change-feed edits graded by the snapshot rules as they stream in."""
    return edit_quality_stream_job(spark, root, scratch_folder(spark, "edit-quality"))


def incremental_refine_stream(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages read as a stream; every successful run graded once its pages are known."""
    return incremental_refine_stream_job(spark, root, scratch_folder(spark, "incremental"))
