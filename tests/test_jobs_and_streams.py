"""Layer-writing jobs and streams: results read back, reruns, restarts and failures."""

from __future__ import annotations

import hashlib
from collections import Counter
import os
import tempfile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from result_sets import assert_same, data_dir, rowset

from tessera.operators import changefeed as cf
from tessera.plans import edit_queries as eq
from tessera.plans import jobs
from tessera.plans import queries as q
from tessera.streaming import feeds

ROOT_NAME = "sf0.001"


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="tessera-job-")


@pytest.fixture(autouse=True)
def a_batch_for_each_file(monkeypatch):
    monkeypatch.setattr(feeds, "BATCH_BYTES", 1)


def _digest(folder: str) -> dict:
    d = {}
    for p in sorted(Path(folder).rglob("*.parquet")):
        d[str(p.relative_to(folder))] = hashlib.sha256(p.read_bytes()).hexdigest()
    return d


def test_ingest_lands_runs_once_and_gates(spark, out):
    root = data_dir(ROOT_NAME)
    first = jobs.bronze_ingest_job(spark, root, out)
    assert_same(first, q.run_manifest(spark, root).collect())
    complete = jobs.successful_runs(spark, out)
    files = lambda: {k: v for k, v in _digest(f"{out}/bronze").items() if k.split("run_id=")[-1].split("/")[0] in complete}
    pages = lambda: spark.read.parquet(f"{out}/bronze/pages").drop("requested_at").collect()
    before, landed = files(), pages()
    again = jobs.bronze_ingest_job(spark, root, out)
    assert again.count() == 0
    assert before and files() == before
    assert Counter(pages()) == Counter(landed)  # failed runs are landed anew, with the same pages here
    gate = {r["run_id"]: r["verdict"] for r in q.empty_batch_gate(spark, root).collect()}
    manifests = set(jobs.partition_values(spark, f"{out}/bronze/manifest", "run_id"))
    assert manifests == {r for r, v in gate.items() if v == "PASS"}


def test_refine_publish_and_versions(spark, out):
    root = data_dir(ROOT_NAME)
    jobs.bronze_ingest_job(spark, root, out)
    silver = jobs.refine_job(spark, root, out)
    expected = q.gold_projection(spark, root)
    cols = ["chapter_id", "chapter_name", "city", "state", "longitude", "latitude", "dq_status", "dq_warnings"]
    assert rowset(silver.collect(), cols) == rowset(expected.collect(), cols)
    assert silver.select("ingest_timestamp").distinct().count() == 1
    latest = jobs.latest_manifest_run(spark, out)
    quarantine = spark.read.parquet(f"{out}/quarantine/ingest_run_id={latest}")
    assert quarantine.count() == q.quarantine_rows(spark, root).filter(f"ingest_run_id = '{latest}'").count()
    metrics = jobs.read_metrics(spark, out).collect()
    assert len(metrics) == 1 and metrics[0]["execution_ms"] > 0
    assert metrics[0]["rows_in"] == metrics[0]["rows_ok"] + metrics[0]["rows_warning"] + metrics[0]["rows_quarantined"]

    gold = jobs.publish_job(spark, out).collect()
    assert rowset(gold, cols) == rowset(expected.collect(), cols)
    rerun = jobs.publish_job(spark, out).collect()
    assert rowset(rerun, cols) == rowset(gold, cols)
    v1 = _digest(f"{out}/gold/v1")
    v2 = jobs.publish_version_job(spark, root, out, "v2")
    assert v2.columns[:2] == ["chapter_id", "object_id"] and "data_product" not in v2.columns
    assert v2.count() == len(gold)
    assert _digest(f"{out}/gold/v1") == v1


def test_publish_refuses_empty_silver_and_keeps_gold(spark, out):
    root = data_dir(ROOT_NAME)
    jobs.bronze_ingest_job(spark, root, out)
    jobs.refine_job(spark, root, out)
    other = tempfile.mkdtemp(prefix="tessera-job-")
    full = spark.read.parquet(f"{out}/silver")
    full.write.mode("overwrite").parquet(f"{other}/silver")
    jobs.publish_job(spark, other)
    before = _digest(f"{other}/gold/v1")
    full.limit(0).write.mode("overwrite").parquet(f"{other}/silver")
    with pytest.raises(jobs.GateError):
        jobs.publish_job(spark, other)
    assert _digest(f"{other}/gold/v1") == before


def _split_edits(root: str, parts: int) -> str:
    """A copy of the raw tables whose change feed is split into several files, in arrival order."""
    folder = tempfile.mkdtemp(prefix="tessera-split-")
    table = pq.read_table(f"{root}/chapter_edits.parquet")
    os.makedirs(f"{folder}/chapter_edits.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/chapter_edits.parquet/part-{i:03d}.parquet")
    return folder


def test_state_stream_equals_batch_state_across_batches_and_restart(spark, out):
    root = data_dir(ROOT_NAME)
    split = _split_edits(root, 4)
    streamed = feeds.chapter_state_stream_job(spark, split, out)
    batch = eq.chapter_current_state(spark, root)
    assert_same(streamed, batch.collect())
    again = feeds.chapter_state_stream_job(spark, split, out)
    assert_same(again, batch.collect())


def test_hourly_window_stream_counts_each_edit_once(spark, out):
    root = data_dir(ROOT_NAME)
    split = _split_edits(root, 3)
    got = feeds.edits_hourly_window_job(spark, split, out)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("chapter_edits", pq.read_table(f"{root}/chapter_edits.parquet"))
    want = con.execute("""
        WITH e AS (SELECT DISTINCT ON (edit_id) * FROM chapter_edits ORDER BY edit_id)
        SELECT time_bucket(INTERVAL 1 HOUR, edited_at) AS window_start,
               time_bucket(INTERVAL 1 HOUR, edited_at) + INTERVAL 1 HOUR AS window_end,
               lower(trim(op)) AS op, count(*) AS edits FROM e GROUP BY ALL""").fetchall()
    names = ["window_start", "window_end", "op", "edits"]
    assert_same(got, [dict(zip(names, r)) for r in want])


def test_edit_quality_stream_equals_batch(spark, out):
    root = data_dir(ROOT_NAME)
    split = _split_edits(root, 2)
    got = feeds.edit_quality_stream_job(spark, split, out)
    want = cf.edit_outcomes(cf.flat_edits(cf.dedup_edits(spark.read.parquet(f"{root}/chapter_edits.parquet"))))
    assert_same(got, want.collect())
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == want.filter("outcome = 'QUARANTINE'").count()


def test_incremental_refine_stream_equals_backfill(spark, out):
    root = data_dir(ROOT_NAME)
    got = feeds.incremental_refine_stream_job(spark, root, out)
    assert_same(got, q.graded_features(spark, root).collect())


def test_incremental_refine_takes_late_pages_and_withdraws_runs_that_fail(spark, out):
    """Pages of every run are dealt over two calls; a run whose error page comes late gives no rows."""
    root = data_dir(ROOT_NAME)
    folder = tempfile.mkdtemp(prefix="tessera-late-")
    for name in ("ingest_runs", "state_bounds"):
        os.symlink(f"{root}/{name}.parquet", f"{folder}/{name}.parquet")
    pages = pq.read_table(f"{root}/source_pages.parquet")
    os.makedirs(f"{folder}/source_pages.parquet")
    broken = max(r["run_id"] for r in q.run_manifest(spark, root).collect())
    # The error page is made up for this test.
    error = {"page_id": 10**9, "run_id": broken, "page_no": 10**6, "http_status": 200, "body": '{"error": {"code": 500}}',
             "requested_at": pages["requested_at"][0].as_py()}
    odd = [i % 2 == 1 for i in range(pages.num_rows)]
    late = pa.concat_tables([pages.filter(odd), pa.Table.from_pylist([error], pages.schema)])
    pq.write_table(pages.filter([not o for o in odd]), f"{folder}/source_pages.parquet/part-000.parquet")
    early = feeds.incremental_refine_stream_job(spark, folder, out).count()
    pq.write_table(late, f"{folder}/source_pages.parquet/part-001.parquet")
    got = feeds.incremental_refine_stream_job(spark, folder, out)
    want = q.graded_features(spark, root).filter(f"run_id <> '{broken}'").collect()
    assert 0 < early < len(want)
    assert_same(got, want)
    assert broken not in {r["run_id"] for r in jobs.read_metrics(spark, out).collect()}
    assert jobs.latest_manifest_run(spark, out) < broken


def test_gold_merge_from_edits(spark, out):
    import math

    from plain_model import invalid, warns

    root = data_dir(ROOT_NAME)
    jobs.bronze_ingest_job(spark, root, out)
    jobs.refine_job(spark, root, out)
    jobs.publish_job(spark, out)
    merged = {(r["object_id"], r["source"]): r for r in jobs.merge_edits_into_gold(spark, root, out).collect()}
    latest = jobs.latest_manifest_run(spark, out)
    started = [r for r in pq.read_table(f"{root}/ingest_runs.parquet").to_pylist() if r["run_id"] == latest][0]["started_at"]
    seen, last = set(), {}
    for e in pq.read_table(f"{root}/chapter_edits.parquet").to_pylist():
        if e["edit_id"] in seen or e["edited_at"] <= started:
            continue
        seen.add(e["edit_id"])
        op = e["op"].strip().lower()
        if op in ("add", "update", "delete"):
            k = (e["edited_at"], e["edit_id"])
            if e["object_id"] not in last or k > last[e["object_id"]][0]:
                last[e["object_id"]] = (k, op, e)
    silver = spark.read.parquet(f"{out}/silver").collect()
    expected = Counter(("snapshot", r["object_id"]) for r in silver if r["object_id"] not in last)
    for o, (_, op, e) in last.items():
        a, g = e["attributes"] or {}, e["geometry"] or {}
        row = dict(longitude=g.get("x"), latitude=g.get("y"), city=a.get("City"))
        if op != "delete" and a.get("State") in ("CA", "OR", "WA") and not invalid(row):
            expected[("edit", o)] += 1
            got = merged[(o, "edit")]
            assert got["dq_status"] == ("WARNING" if warns(row["city"]) else "OK")
            assert got["last_edit_id"] == e["edit_id"]
            assert math.isclose(got["longitude"], row["longitude"])
    got_counts = Counter()
    for (o, source) in merged:
        got_counts[(source, o)] += 1
    assert sum(expected.values()) == len(spark.read.parquet(f"{out}/gold/v1_merged").collect())
    assert set(got_counts) == set(expected)


def test_state_stream_resumes_when_more_of_the_feed_arrives(spark, out):
    root = data_dir(ROOT_NAME)
    table = pq.read_table(f"{root}/chapter_edits.parquet")
    folder = tempfile.mkdtemp(prefix="tessera-feed-")
    os.makedirs(f"{folder}/chapter_edits.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/chapter_edits.parquet/part-000.parquet")
    feeds.chapter_state_stream_job(spark, folder, out)
    pq.write_table(table.slice(half), f"{folder}/chapter_edits.parquet/part-001.parquet")
    resumed = feeds.chapter_state_stream_job(spark, folder, out)
    assert_same(resumed, eq.chapter_current_state(spark, root).collect())
    hourly_out = tempfile.mkdtemp(prefix="tessera-job-")
    part = tempfile.mkdtemp(prefix="tessera-feed-")
    os.makedirs(f"{part}/chapter_edits.parquet")
    pq.write_table(table.slice(0, half), f"{part}/chapter_edits.parquet/part-000.parquet")
    feeds.edits_hourly_window_job(spark, part, hourly_out)
    pq.write_table(table.slice(half), f"{part}/chapter_edits.parquet/part-001.parquet")
    resumed_hours = feeds.edits_hourly_window_job(spark, part, hourly_out)
    assert_same(resumed_hours, feeds.edits_hourly_window_job(spark, folder, tempfile.mkdtemp()).collect())


def test_a_stopped_backfill_keeps_its_finished_runs(spark, out, monkeypatch):
    root = data_dir(ROOT_NAME)
    jobs.bronze_ingest_job(spark, root, out)
    write, calls = jobs._write_metrics, []

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        write(*args)

    monkeypatch.setattr(jobs, "_write_metrics", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.backfill_job(spark, root, out, at_once=30)
    monkeypatch.undo()
    runs = sorted(jobs.successful_runs(spark, out))
    assert [r.run_id for r in jobs.read_metrics(spark, out).orderBy("run_id").collect()] == runs[:30] != runs
    finished = {f: f.stat().st_mtime_ns for r in runs[:30] for f in Path(out, "silver_history", f"ingest_run_id={r}").glob("*.parquet")}
    jobs.backfill_job(spark, root, out, at_once=30)
    assert [r.run_id for r in jobs.read_metrics(spark, out).orderBy("run_id").collect()] == runs
    assert finished and all(f.stat().st_mtime_ns == t for f, t in finished.items())
    assert_same(jobs.graded_from_layers(spark, out), q.graded_features(spark, root).collect())


def test_execution_time_follows_a_run_that_takes_long(spark, out):
    root = data_dir(ROOT_NAME)
    folder = tempfile.mkdtemp(prefix="tessera-slow-")
    for name in ("ingest_runs", "state_bounds"):
        os.symlink(f"{root}/{name}.parquet", f"{folder}/{name}.parquet")
    pages = pq.read_table(f"{root}/source_pages.parquet")
    slow = sorted(r["run_id"] for r in q.run_manifest(spark, root).collect())[3]
    # The padding is made up for this test: it takes long to parse and adds no rows.
    padding = '{"padding": [' + "0.5, " * 2_000_000 + "0],"
    rows = [r | {"body": padding + r["body"].lstrip()[1:]} if r["run_id"] == slow and r["http_status"] == 200 else r
            for r in pages.to_pylist()]
    pq.write_table(pa.Table.from_pylist(rows, pages.schema), f"{folder}/source_pages.parquet")
    jobs.bronze_ingest_job(spark, folder, out)
    jobs.backfill_job(spark, folder, out)
    took = {r.run_id: r.execution_ms for r in jobs.read_metrics(spark, out).collect()}
    assert took[slow] > 3 * sorted(took.values())[-2] and min(took.values()) > 0
