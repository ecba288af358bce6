"""Change-feed and publish-audit queries against their expected-result SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from result_sets import assert_same, data_dir

from tessera.operators import approx
from tessera.plans import analysis_queries as aq
from tessera.plans import edit_queries as eq
from tessera.plans import publishing_sql as psql

ROOTS = ["sf0.001", "odd"]
TABLES = ["chapter_edits", "ingest_runs", "publish_events", "contract_columns"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.register(t, pq.read_table(f"{root}/{t}.parquet"))
    return con


def sql_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


CASES = [
    (eq.edit_dedup, eq.EDIT_DEDUP_SQL),
    (eq.chapter_current_state, eq.CURRENT_STATE_SQL),
    (eq.chapter_history_scd2, eq.HISTORY_SCD2_SQL),
    (eq.late_edits, eq.LATE_EDITS_SQL),
    (eq.editor_sessions, eq.EDITOR_SESSIONS_SQL),
    (eq.hot_objects_topk, eq.HOT_OBJECTS_TOPK_SQL),
    (eq.edit_sequence_anomalies, eq.SEQUENCE_ANOMALIES_SQL),
    (eq.edit_quality_daily, eq.EDIT_QUALITY_DAILY_SQL),
    (aq.freshness_sla, psql.FRESHNESS_SLA_SQL),
    (aq.sla_monthly_summary, psql.SLA_MONTHLY_SUMMARY_SQL),
    (aq.publish_latency, psql.PUBLISH_LATENCY_SQL),
    (aq.contract_version_diff, psql.CONTRACT_VERSION_DIFF_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, query, sql):
    r = data_dir(root)
    assert_same(query(spark, r), sql_rows(duck(r), sql))


@pytest.mark.parametrize("root", ROOTS)
def test_approx_hot_objects(spark, root):
    r = data_dir(root)
    edits = pq.read_table(f"{r}/chapter_edits.parquet", columns=["object_id"]).column(0).to_pylist()
    n = len(edits)
    exact = Counter(edits)
    got = {x["object_id"]: x["est_edits"] for x in aq.approx_hot_objects(spark, r).collect()}
    for o, c in exact.items():
        if c > 0.01 * n:
            assert o in got
    for o, est in got.items():
        assert exact[o] > 0.005 * n
        assert exact[o] <= est <= exact[o] + 0.001 * n


def test_heavy_hitters_are_counted_exactly_among_many_items(spark):
    items = spark.range(30_000).selectExpr("id % 3000 AS item").union(spark.range(1000).selectExpr("-1L")).union(spark.range(900).selectExpr("CAST(NULL AS LONG)"))
    assert [tuple(x) for x in approx.heavy_hitters(items, "item").collect()] == [(-1, 1000)]


@pytest.mark.parametrize("root", ROOTS)
def test_delivery_lag_quantiles(spark, root):
    r = data_dir(root)
    rows = pq.read_table(f"{r}/chapter_edits.parquet").to_pylist()
    seen, delays = set(), defaultdict(list)
    for e in rows:
        if e["edit_id"] in seen:
            continue
        seen.add(e["edit_id"])
        delays[e["edited_at"].date()].append((e["received_at"] - e["edited_at"]).total_seconds())
    got = aq.edit_delivery_lag_quantiles(spark, r).collect()
    assert len(got) == 4 * len(delays)
    for g in got:
        v = sorted(delays[g["day"]])
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if math.isclose(x, g["delay_seconds"], abs_tol=1e-6)]
        assert ranks and any(abs(rk - g["q"] * n) <= 0.001 * n + 1 for rk in ranks)


def test_publish_lineage_and_health(spark):
    r = data_dir("odd")
    lineage = aq.publish_lineage(spark, r).collect()
    assert len(lineage) == pq.read_table(f"{r}/publish_events.parquet").num_rows
    assert all(x["record_count"] is None or x["run_verdict"] == "PASS" for x in lineage)
    per_day = Counter((x["version"], x["published_at"].date()) for x in lineage if x["last_of_day"])
    assert all(v == 1 for v in per_day.values())
    health = aq.run_health_report(spark, r).collect()
    assert len(health) == pq.read_table(f"{r}/ingest_runs.parquet").num_rows
    for h in health:
        if h["verdict"] == "FAIL":
            assert h["rows_in"] is None and h["ca_alert"] is None
        else:
            assert h["rows_in"] == h["rows_ok"] + h["rows_warning"] + h["rows_quarantined"]
            assert h["ca_alert"] is not None
