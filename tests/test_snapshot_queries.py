"""Snapshot-chain queries against the plain-Python model, on two folders of raw tables.

``odd`` holds null bodies, repeated pages, repeated keys and other defects; ``sf0.001`` is a
small regular sample.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from result_sets import assert_same, data_dir, norm, rowset
from plain_model import EXPECTED, Model, components, haversine, normalize_name, warns

from tessera.plans import analysis_queries as aq
from tessera.plans import queries as q

ROOTS = ["sf0.001", "odd"]
_models: dict[str, Model] = {}


@pytest.fixture(params=ROOTS)
def case(request):
    root = data_dir(request.param)
    if root not in _models:
        _models[root] = Model(root)
    return root, _models[root]


def test_feature_service_scan(spark, case):
    root, m = case
    want = [dict(run_id=p["run_id"], page_no=p["page_no"], page_id=p["page_id"],
                 requested_at=p["requested_at"], body=p["body"]) for p in m.landed.values()]
    assert_same(q.feature_service_scan(spark, root), want)


def test_bronze_envelope_parse(spark, case):
    root, m = case
    want = [dict(run_id=k[0], page_no=k[1], parse_status=v[0], feature_count=v[1]) for k, v in m.parsed.items()]
    assert_same(q.bronze_envelope_parse(spark, root), want)


def test_empty_batch_gate(spark, case):
    root, m = case
    assert_same(q.empty_batch_gate(spark, root), list(m.gate.values()))


def test_run_manifest_and_latest(spark, case):
    root, m = case
    runs = {r["run_id"]: r for r in m.runs}
    want = [dict(run_id=r, ingest_timestamp_utc=runs[r]["started_at"], record_count=m.gate[r]["features"],
                 source=runs[r]["source_url"], states=runs[r]["scope"]) for r in m.successful]
    assert_same(q.run_manifest(spark, root), want)
    assert_same(q.latest_run(spark, root), [dict(run_id=m.latest, record_count=m.gate[m.latest]["features"])])


FLAT = ["run_id", "page_no", "position", "object_id", "chapter_id", "chapter_name", "city", "state",
        "longitude", "latitude"]


def test_explode_flatten_scope(spark, case):
    root, m = case
    assert_same(q.explode_features(spark, root), m.elements,
                ["run_id", "page_no", "position", "is_null", "object_id"])
    assert_same(q.flatten_features(spark, root), m.elements, FLAT)
    assert_same(q.scope_filter(spark, root), m.in_scope, FLAT)


def test_rules(spark, case):
    root, m = case
    from plain_model import invalid
    assert_same(q.invalid_coordinates(spark, root), [dict(r, invalid=invalid(r)) for r in m.in_scope],
                ["run_id", "page_no", "position", "longitude", "latitude", "invalid"])
    assert_same(q.missing_city(spark, root), [dict(r, warn=warns(r["city"])) for r in m.in_scope],
                ["run_id", "page_no", "position", "city", "warn"])
    assert_same(q.graded_features(spark, root), m.graded, FLAT + ["outcome"])


def test_layers_split_every_row_once(spark, case):
    root, m = case
    quar = [dict(r, ingest_run_id=r["run_id"], reason_code="INVALID_COORDINATES")
            for r in m.graded if r["outcome"] == "QUARANTINE"]
    qdf = q.quarantine_rows(spark, root)
    assert_same(qdf, quar, [c for c in qdf.columns if c != "ingest_timestamp"])
    assert qdf.select("ingest_timestamp").distinct().count() <= 1
    assert_same(q.valid_rows(spark, root), m.valid, FLAT)
    silver = [dict(r, ingest_run_id=r["run_id"], dq_status=r["outcome"],
                   dq_warnings=["MISSING_OR_UNKNOWN_CITY"] if r["outcome"] == "WARNING" else [])
              for r in m.valid]
    sdf = q.dq_grading(spark, root)
    assert_same(sdf, silver, [c for c in sdf.columns if c != "ingest_timestamp"])
    rec = q.count_reconciliation(spark, root).collect()
    assert len(rec) == len(m.successful) and all(r["balanced"] for r in rec)


def test_counts(spark, case):
    root, m = case
    c = m.counts
    assert_same(q.row_counts(spark, root),
                [dict(run_id=r, rows_in=v["rows_in"], rows_quarantined=v["rows_quarantined"]) for r, v in c.items()])
    assert_same(q.status_counts(spark, root),
                [dict(run_id=r, dq_status=s, rows=v["rows_ok" if s == "OK" else "rows_warning"])
                 for r, v in c.items() for s in ("OK", "WARNING")])
    assert_same(q.non_empty_gate(spark, root),
                [dict(run_id=r, silver_rows=v["rows_ok"] + v["rows_warning"],
                      gate="FAIL" if v["rows_ok"] + v["rows_warning"] == 0 else "PASS") for r, v in c.items()])
    latest = c[m.latest]
    assert_same(q.gold_metrics(spark, root), [dict(total=latest["rows_ok"] + latest["rows_warning"],
                                                   ok=latest["rows_ok"], warning=latest["rows_warning"])])
    bd = Counter((r["run_id"], r["state"], r["outcome"]) for r in m.graded)
    keys = {(r, s) for r, s, _ in bd}
    assert_same(q.warning_breakdown_by_state(spark, root),
                [dict(run_id=r, state=s, ok=bd[(r, s, "OK")], warning=bd[(r, s, "WARNING")],
                      quarantined=bd[(r, s, "QUARANTINE")],
                      rows=bd[(r, s, "OK")] + bd[(r, s, "WARNING")] + bd[(r, s, "QUARANTINE")]) for r, s in keys])


def test_defect_profile_and_drift(spark, case):
    root, m = case

    def kind(r, axis):
        k = r["x_kind" if axis == "longitude" else "y_kind"]
        v = r[axis]
        lim = 180 if axis == "longitude" else 90
        if k != "number":
            return k
        if math.isnan(v):
            return "nan"
        return "out_of_range" if not -lim <= v <= lim else None
    c = Counter((r["run_id"], a, kind(r, a)) for r in m.in_scope for a in ("longitude", "latitude"))
    assert_same(q.coordinate_defect_profile(spark, root),
                [dict(run_id=k[0], axis=k[1], defect=k[2], rows=v) for k, v in c.items() if k[2]])
    present = defaultdict(Counter)
    for r in m.elements:
        if r["attr_keys"] is not None:
            for key in set(r["attr_keys"]):
                present[r["run_id"]][key] += 1
    want = []
    for run in m.successful:
        for key in EXPECTED:
            if present[run][key] == 0:
                want.append(dict(run_id=run, field_name=key, drift="missing", features_with_field=0))
        for key, n in present[run].items():
            if key not in EXPECTED:
                want.append(dict(run_id=run, field_name=key, drift="unexpected", features_with_field=n))
    assert_same(q.schema_drift_report(spark, root), want)


def test_repeated_pages(spark, case):
    root, m = case
    groups = defaultdict(list)
    for p in m.pages:
        groups[(p["run_id"], p["page_no"])].append(p)
    want = [dict(run_id=k[0], page_no=k[1], landings=len(v),
                 ok_landings=sum(p["http_status"] == 200 for p in v),
                 distinct_ok_bodies=len({p["body"] for p in v if p["http_status"] == 200 and p["body"] is not None}),
                 first_requested_at=min(p["requested_at"] for p in v),
                 last_requested_at=max(p["requested_at"] for p in v)) for k, v in groups.items() if len(v) > 1]
    assert_same(q.repeated_pages(spark, root), want)


def test_raw_payload_is_the_source_text(spark, case):
    root, m = case
    got = q.quarantine_raw_payload(spark, root).collect()
    by_key = {(r["run_id"], r["page_no"], r["position"]): r for r in m.graded if r["outcome"] == "QUARANTINE"}
    assert len(got) == len(by_key)
    for g in got:
        ref = by_key[(g["ingest_run_id"], g["page_no"], g["position"])]
        body = m.landed[(g["ingest_run_id"], g["page_no"])]["body"]
        assert g["raw_feature"] in body
        assert norm(json.loads(g["raw_feature"])) == norm(ref["element"])


def pq_rows(root, name):
    from plain_model import rows
    return rows(root, name)


def test_trend_and_anomaly(spark, case):
    root, m = case
    rated = [(r, m.counts[r]) for r in m.successful if m.counts[r]["rows_in"] > 0]
    want, prev = [], None
    for r, c in rated:
        qr, wr = c["rows_quarantined"] / c["rows_in"], c["rows_warning"] / c["rows_in"]
        want.append(dict(run_id=r, quarantine_rate=qr, warning_rate=wr,
                         quarantine_delta=None if prev is None else qr - prev[0],
                         warning_delta=None if prev is None else wr - prev[1]))
        prev = (qr, wr)
    assert_same(q.quality_trend(spark, root), want)
    flagged = []
    for i, w in enumerate(want):
        if i < 3:
            continue
        base = [x["quarantine_rate"] for x in want[max(0, i - 7):i]]
        mean = sum(base) / len(base)
        std = math.sqrt(sum((b - mean) ** 2 for b in base) / (len(base) - 1))
        if std > 0 and w["quarantine_rate"] > mean + 3 * std:
            flagged.append(dict(run_id=w["run_id"], quarantine_rate=w["quarantine_rate"],
                                baseline_mean=mean, baseline_std=std))
    assert_same(q.quarantine_rate_anomaly(spark, root), flagged)


# --- histories --------------------------------------------------------------------------

TUPLE = ["chapter_id", "chapter_name", "city", "state", "longitude", "latitude"]


def _tuple(r):
    return tuple(norm(r[c]) for c in TUPLE)


def test_snapshot_diff(spark, case):
    root, m = case
    states = defaultdict(set)
    for r in m.valid:
        if r["object_id"] is not None:
            states[(r["run_id"], r["object_id"])].add(_tuple(r))
    want = []
    runs = m.successful
    for prev, cur in zip(runs, runs[1:]):
        objs = {o for (r, o) in states if r in (prev, cur)}
        for o in objs:
            a, b = states.get((prev, o)), states.get((cur, o))
            change = "added" if a is None else "removed" if b is None else ("changed" if a != b else None)
            if change:
                want.append(dict(run_id=cur, previous_run_id=prev, object_id=o, change=change))
    assert_same(aq.snapshot_diff(spark, root), want)


def test_snapshot_history_scd2(spark, case):
    root, m = case
    seq = {r: i for i, r in enumerate(m.successful)}
    version = defaultdict(set)
    for r in m.valid:
        if r["object_id"] is not None:
            version[(r["object_id"], r["run_id"])].add(tuple(r[c] for c in TUPLE))

    def key(t):
        return tuple((v is not None, v if v is not None else 0) for v in t)
    per_obj = defaultdict(list)
    for (o, run), ts in version.items():
        per_obj[o].append((seq[run], run, max(ts, key=key)))
    want = []
    for o, items in per_obj.items():
        items.sort()
        start = None
        for i, (s, run, t) in enumerate(items):
            if start is None:
                start = (s, run, t, 1)
            elif s == prev_s + 1 and norm(t) == norm(start[2]):
                start = (start[0], start[1], start[2], start[3] + 1)
            else:
                want.append((o, start, prev_run))
                start = (s, run, t, 1)
            prev_s, prev_run = s, run
        want.append((o, start, prev_run))
    rows = [dict(object_id=o, **dict(zip(TUPLE, st[2])), valid_from_run=st[1], valid_to_run=end,
                 runs=st[3], is_current=end == m.latest) for o, st, end in want]
    assert_same(aq.snapshot_history_scd2(spark, root), rows)


def test_first_last_churn_instability(spark, case):
    root, m = case
    seen = defaultdict(set)
    for r in m.in_scope:
        if r["chapter_id"] is not None:
            seen[r["chapter_id"]].add(r["run_id"])
    assert_same(aq.chapter_first_last_seen(spark, root),
                [dict(chapter_id=k, first_run=min(v), last_run=max(v), runs_seen=len(v), in_latest=m.latest in v)
                 for k, v in seen.items()])
    seq = {r: i for i, r in enumerate(m.successful)}
    present = defaultdict(set)
    for r in m.in_scope:
        if r["object_id"] is not None:
            present[r["object_id"]].add(seq[r["run_id"]])
    gaps = []
    for o, ss in present.items():
        ss = sorted(ss)
        for a, b in zip(ss, ss[1:]):
            if b - a > 1:
                gaps.append(dict(object_id=o, gap_first_run=m.successful[a + 1], gap_last_run=m.successful[b - 1],
                                 gap_runs=b - a - 1))
    assert_same(aq.key_churn(spark, root), gaps)
    by_key, by_obj = defaultdict(set), defaultdict(set)
    for r in m.in_scope:
        if r["object_id"] is not None and r["chapter_id"] is not None:
            by_key[r["chapter_id"]].add(r["object_id"])
            by_obj[r["object_id"]].add(r["chapter_id"])
    want = [dict(kind="shared_key", value=k, members=[str(x) for x in sorted(v)]) for k, v in by_key.items() if len(v) > 1]
    want += [dict(kind="changing_key", value=str(k), members=sorted(v, key=lambda s: s.encode()))
             for k, v in by_obj.items() if len(v) > 1]
    assert_same(aq.key_instability(spark, root), want)


def test_quality_regressions(spark, case):
    root, m = case
    sev = {"OK": 0, "WARNING": 1, "QUARANTINE": 2}
    prev, last = m.successful[-2], m.successful[-1]
    worst = defaultdict(dict)
    for r in m.graded:
        if r["object_id"] is not None and r["run_id"] in (prev, last):
            w = worst[r["object_id"]]
            w[r["run_id"]] = max(w.get(r["run_id"], 0), sev[r["outcome"]])
    names = {v: k for k, v in sev.items()}
    want = [dict(object_id=o, previous_outcome=names[w[prev]], latest_outcome=names[w[last]])
            for o, w in worst.items() if prev in w and last in w and w[last] > w[prev]]
    assert_same(aq.quality_regressions(spark, root), want)


# --- spatial and keys -------------------------------------------------------------------

def test_grid_and_duplicate_locations(spark, case):
    root, m = case
    lv = m.of_latest(m.valid)
    cells = defaultdict(list)
    for r in lv:
        cells[(math.floor(r["longitude"]), math.floor(r["latitude"]))].append(r)
    assert_same(aq.grid_density(spark, root),
                [dict(cell_lon=k[0], cell_lat=k[1], rows=len(v),
                      chapters=len({r["chapter_id"] for r in v if r["chapter_id"] is not None}))
                 for k, v in cells.items()])
    pts = defaultdict(set)
    for r in lv:
        if r["object_id"] is not None:
            pts[(r["longitude"], r["latitude"])].add(r["object_id"])
    assert_same(aq.duplicate_locations(spark, root),
                [dict(longitude=k[0], latitude=k[1], object_ids=sorted(v)) for k, v in pts.items() if len(v) > 1])


def test_nearest_chapter_matches_brute_force(spark, case):
    root, m = case
    pts = {}
    for r in m.of_latest(m.valid):
        if r["object_id"] is not None:
            p = (r["longitude"], r["latitude"])
            pts[r["object_id"]] = min(pts.get(r["object_id"], p), p)
    want = []
    for o, (x, y) in pts.items():
        best = min(((haversine(x, y, px, py), oo) for oo, (px, py) in pts.items() if oo != o), default=None)
        if best:
            want.append(dict(object_id=o, nearest_object_id=best[1], distance_km=best[0]))
    got = {r["object_id"]: r for r in aq.nearest_chapter(spark, root).collect()}
    assert set(got) == {w["object_id"] for w in want}
    for w in want:
        g = got[w["object_id"]]
        assert abs(g["distance_km"] - w["distance_km"]) < 1e-6
        if g["nearest_object_id"] != w["nearest_object_id"]:
            # Only an exact distance tie may pick another object; then the smaller id must win.
            x, y = pts[w["object_id"]]
            assert abs(haversine(x, y, *pts[g["nearest_object_id"]]) - w["distance_km"]) < 1e-9


def test_city_imputation_matches_brute_force(spark, case):
    root, m = case
    lv = m.of_latest(m.valid)
    train = [r for r in lv if r["outcome"] == "OK" and r["city"] is not None]
    want = []
    for r in lv:
        if r["outcome"] != "WARNING":
            continue
        cands = [(haversine(r["longitude"], r["latitude"], t["longitude"], t["latitude"]), t["city"].encode(), t["city"])
                 for t in train if t["state"] == r["state"]]
        best = min(cands) if cands else None
        want.append(dict(ingest_run_id=r["run_id"], page_no=r["page_no"], position=r["position"],
                         chapter_id=r["chapter_id"], suggested_city=best[2] if best else None,
                         distance_km=best[0] if best else None))
    assert_same(aq.city_imputation(spark, root), want)


def test_duplicate_chapter_groups(spark, case):
    root, m = case
    edges = []
    for r in m.valid:
        if r["object_id"] is None:
            continue
        if r["chapter_id"] is not None:
            edges.append((r["object_id"], ("k", r["chapter_id"])))
        edges.append((r["object_id"], ("p", r["longitude"] + 0.0, r["latitude"] + 0.0)))
    comp = components(edges)
    want = [dict(object_id=o, group_id=g, group_size=n) for o, (g, n) in comp.items() if n >= 2]
    assert_same(aq.duplicate_chapter_groups(spark, root), want)


def test_name_duplicates_and_dedup(spark, case):
    root, m = case
    lv = [r for r in m.of_latest(m.valid) if r["chapter_name"] is not None and r["chapter_id"] is not None]
    ids, n = defaultdict(set), Counter()
    for r in lv:
        k = normalize_name(r["chapter_name"])
        ids[k].add(r["chapter_id"])
        n[k] += 1
    assert_same(aq.name_duplicates(spark, root),
                [dict(norm_name=k, chapter_ids=sorted(v, key=str.encode), rows=n[k]) for k, v in ids.items() if len(v) > 1])
    d = aq.dedup_by_key(spark, root).collect()
    keys = [r["chapter_id"] for r in d if r["chapter_id"] is not None]
    assert len(keys) == len(set(keys))
    latest = m.of_latest(m.valid)
    assert set(keys) == {r["chapter_id"] for r in latest if r["chapter_id"] is not None}
    assert sum(r["chapter_id"] is None for r in d) == sum(r["chapter_id"] is None for r in latest)
    best = {}
    for r in latest:
        if r["chapter_id"] is None:
            continue
        k = (r["outcome"] == "OK", r["object_id"] is not None, r["object_id"] or 0)
        if r["chapter_id"] not in best or k > best[r["chapter_id"]]:
            best[r["chapter_id"]] = k
    for r in d:
        if r["chapter_id"] is not None:
            b = best[r["chapter_id"]]
            assert (r["dq_status"] == "OK", r["object_id"] is not None, r["object_id"] or 0) == b


# --- approximate ------------------------------------------------------------------------

def test_approx_distinct(spark, case):
    root, m = case
    exact = defaultdict(set)
    groups = set()
    for r in m.in_scope:
        groups.add((r["run_id"], r["state"]))
        if r["chapter_id"] is not None:
            exact[(r["run_id"], r["state"])].add(r["chapter_id"])
    got = {(r["run_id"], r["state"]): r["approx_chapters"] for r in aq.approx_distinct_chapters(spark, root).collect()}
    assert set(got) == groups
    for k in groups:
        n = len(exact[k])
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.08 * n


def test_approx_quantiles(spark, case):
    root, m = case
    vals = defaultdict(list)
    for r in m.of_latest(m.valid):
        vals[(r["state"], "longitude")].append(r["longitude"])
        vals[(r["state"], "latitude")].append(r["latitude"])
    got = aq.approx_coordinate_quantiles(spark, root).collect()
    assert len(got) == 5 * len(vals)
    for g in got:
        v = sorted(vals[(g["state"], g["axis"])])
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == g["value"]]
        assert ranks, "value must be an element"
        assert any(abs(rk - g["q"] * n) <= 0.001 * n + 1 for rk in ranks)


def test_review_sample_is_reproducible_and_within_bounds(spark, case):
    root, m = case
    a = aq.quality_review_sample(spark, root).collect()
    b = aq.quality_review_sample(spark, root).collect()
    cols = ["run_id", "page_no", "position", "chapter_id", "city", "longitude", "latitude", "outcome"]
    assert rowset(a, cols) == rowset(b, cols)
    population = {(r["run_id"], r["page_no"], r["position"]): r for r in m.graded if r["outcome"] != "OK"}
    strata = Counter((r["run_id"], r["outcome"]) for r in population.values())
    kept = Counter()
    for r in a:
        ref = population[(r["run_id"], r["page_no"], r["position"])]
        assert norm(r["city"]) == norm(ref["city"]) and r["outcome"] == ref["outcome"]
        kept[(r["run_id"], r["outcome"])] += 1
    for k, n in strata.items():
        assert abs(kept[k] - n * 0.01) <= 3 * math.sqrt(n * 0.01 * 0.99) + 1


def test_snapshot_vs_feed(spark, case):
    root, m = case
    from tessera.plans import edit_queries as eq
    feed = {r["object_id"]: tuple(norm(r[c]) for c in TUPLE)
            for r in eq.chapter_current_state(spark, root).collect() if r["state"] in ("CA", "OR", "WA")}
    snap = defaultdict(set)
    for r in m.of_latest(m.in_scope):
        if r["object_id"] is not None:
            snap[r["object_id"]].add(_tuple(r))
    want = []
    for o in set(feed) | set(snap):
        if o not in snap:
            s = "only_feed"
        elif o not in feed:
            s = "only_snapshot"
        else:
            s = "same" if snap[o] == {feed[o]} else "differs"
        want.append(dict(object_id=o, status=s))
    assert_same(aq.snapshot_vs_feed_reconcile(spark, root), want)
