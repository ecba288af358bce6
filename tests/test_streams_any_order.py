"""Change-feed streams over several files whose order is not the order of arrival."""

from __future__ import annotations

import pytest
from result_sets import assert_same, data_dir
from pyspark.sql import functions as F

from tessera.plans import edit_queries as eq
from tessera.streaming import feeds


@pytest.fixture
def shuffled(spark, tmp_path):
    """The odd feed in three files, the newest messages in the first, the last one still to come."""
    feed = spark.read.parquet(data_dir("odd") + "/chapter_edits.parquet")
    cuts = feed.select(F.percentile_approx(F.unix_micros("received_at"), [0.3, 0.7])).first()[0]
    at = F.unix_micros("received_at")
    parts = [feed.filter(at > cuts[1]), feed.filter(at <= cuts[0]), feed.filter((at > cuts[0]) & (at <= cuts[1]))]

    def deliver(some: slice) -> str:
        for part in parts[some]:
            part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed/chapter_edits.parquet")
        return f"{tmp_path}/feed"

    return deliver


def test_streams_lose_no_edit_in_any_file_order_or_after_a_restart(spark, shuffled, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "BATCH_BYTES", 1)  # a batch for each file
    for some in (slice(0, 2), slice(2, 3)):
        root = shuffled(some)
        state = feeds.chapter_state_stream_job(spark, root, f"{tmp_path}/state")
        hours = feeds.edits_hourly_window_job(spark, root, f"{tmp_path}/hours")
    assert_same(state, eq.chapter_current_state(spark, data_dir("odd")).collect())
    feed = spark.read.parquet(data_dir("odd") + "/chapter_edits.parquet")
    assert hours.agg(F.sum("edits")).first()[0] == feed.select("edit_id").distinct().count()


@pytest.mark.parametrize(("batch_bytes", "batches"), [(None, 1), (1, 6)])
def test_small_files_share_a_batch_of_bounded_bytes(spark, tmp_path, monkeypatch, batch_bytes, batches):
    if batch_bytes:
        monkeypatch.setattr(feeds, "BATCH_BYTES", batch_bytes)
    feed = spark.read.parquet(data_dir("odd") + "/chapter_edits.parquet")
    feed.repartition(6).write.parquet(f"{tmp_path}/feed/chapter_edits.parquet")
    graded = feeds.edit_quality_stream_job(spark, f"{tmp_path}/feed", f"{tmp_path}/out")
    assert len(list((tmp_path / "out/graded").glob("batch_id=*"))) == batches
    assert_same(graded, feeds.edit_quality_stream_job(spark, data_dir("odd"), f"{tmp_path}/whole").collect())
