"""Whole-folder edge cases built here: no successful run, and a single successful run."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans import analysis_queries as aq
from tessera.plans import queries as q

T0 = dt.datetime(2026, 6, 1, 5, 0, tzinfo=dt.timezone.utc)


def _folder(bodies: dict[str, str]) -> str:
    """Raw tables with one page per run; the bodies are made up for the test."""
    root = tempfile.mkdtemp(prefix="tessera-edge-")
    runs = sorted(bodies)
    pq.write_table(pa.table({
        "page_id": pa.array(range(1, len(runs) + 1), pa.int64()),
        "run_id": runs, "page_no": pa.array([0] * len(runs), pa.int32()),
        "requested_at": pa.array([T0] * len(runs), pa.timestamp("us", tz="UTC")),
        "http_status": pa.array([200] * len(runs), pa.int32()),
        "body": [bodies[r] for r in runs]}), f"{root}/source_pages.parquet")
    pq.write_table(pa.table({
        "run_id": runs, "run_date": pa.array([T0.date()] * len(runs), pa.date32()),
        "started_at": pa.array([T0] * len(runs), pa.timestamp("us", tz="UTC")),
        "trigger": ["schedule"] * len(runs), "source_url": ["https://example.test/query"] * len(runs),
        "scope": [["CA", "OR", "WA"]] * len(runs)}), f"{root}/ingest_runs.parquet")
    return root


def _feature(oid: int, x: float, city: str) -> dict:
    return {"attributes": {"OBJECTID": oid, "ChapterID": f"CA-{oid}", "City": city, "State": "CA"},
            "geometry": {"x": x, "y": 35.0}}


def test_latest_run_fails_without_a_successful_run(spark):
    root = _folder({"20260601_050000_00000001": '{"error":{"code":500}}',
                    "20260602_050000_00000002": '{"features":[]}'})
    with pytest.raises(Exception):
        q.latest_run(spark, root).collect()


def test_single_successful_run(spark):
    body = json.dumps({"features": [_feature(1, -120.0, "A"), _feature(2, 250.0, "B")]})
    root = _folder({"20260601_050000_00000001": body,
                    "20260602_050000_00000002": "<html>gateway</html>"})
    assert [tuple(r) for r in q.latest_run(spark, root).collect()] == [("20260601_050000_00000001", 2)]
    assert aq.quality_regressions(spark, root).count() == 0
    assert aq.snapshot_diff(spark, root).count() == 0
    gold = q.gold_projection(spark, root).collect()
    assert [(r["chapter_id"], r["dq_status"]) for r in gold] == [("CA-1", "OK")]
