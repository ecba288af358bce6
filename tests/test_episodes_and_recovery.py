"""Follow-ups of edits and of rejected rows against plain loops over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from plain_model import SCOPE, Model, invalid, rows, warns
from result_sets import assert_same, data_dir

from tessera.plans import analysis_queries as aq
from tessera.plans import edit_queries as eq

ROOTS = ["sf0.001", "odd"]
FIELDS = {"chapter_id": "ChapterID", "chapter_name": "University_Chapter", "city": "City", "state": "State"}


@pytest.fixture(scope="module", params=ROOTS)
def model(request):
    return Model(data_dir(request.param))


@pytest.fixture(scope="module")
def edits(model):
    """Distinct edits in effective order, with flat values."""
    found = {e["edit_id"]: e for e in rows(model.root, "chapter_edits")}
    for e in found.values():
        a, g = e["attributes"] or {}, e["geometry"] or {}
        e.update({k: a.get(v) for k, v in FIELDS.items()}, longitude=g.get("x"), latitude=g.get("y"), nop=(e["op"] or "").strip().lower())
    return sorted(found.values(), key=lambda e: (e["edited_at"], e["edit_id"]))


@pytest.fixture(scope="module")
def known(edits):
    by_object = defaultdict(list)
    for e in edits:
        if e["nop"] in ("add", "update", "delete"):
            by_object[e["object_id"]].append(e)
    return by_object


def test_edit_publication_delay(spark, model, edits):
    started = {r["run_id"]: r["started_at"] for r in model.runs if r["run_id"] in set(model.successful)}
    publishes = [p for p in rows(model.root, "publish_events") if p["version"] == "v1" and p["run_id"] in started]
    want = []
    for e in edits:
        found = min((p for p in publishes if started[p["run_id"]] > e["edited_at"]), key=lambda p: (p["published_at"], p["publish_id"]), default=None)
        want.append(dict(edit_id=e["edit_id"], object_id=e["object_id"], edited_at=e["edited_at"], publish_id=found and found["publish_id"],
                         run_id=found and found["run_id"], published_at=found and found["published_at"],
                         delay_seconds=found and (found["published_at"] - e["edited_at"]) / dt.timedelta(seconds=1)))
    assert_same(eq.edit_publication_delay(spark, model.root), want)


def test_chapter_census(spark, model, edits, known):
    first, last = edits[0]["edited_at"].date(), edits[-1]["edited_at"].date()
    want, before = [], {s: set() for s in SCOPE}
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        now = {s: set() for s in SCOPE}
        for o, es in known.items():
            past = [e for e in es if e["edited_at"].date() <= day]
            if past and past[-1]["nop"] != "delete" and past[-1]["state"] in SCOPE:
                now[past[-1]["state"]].add(o)
        want += [dict(day=day, state=s, opening=len(before[s]), gained=len(now[s] - before[s]), lost=len(before[s] - now[s]), closing=len(now[s]))
                 for s in SCOPE]
        before = now
    assert_same(eq.chapter_census(spark, model.root), want)


def test_defect_repair_times(spark, model, known):
    want = []
    for o, es in known.items():
        for defect, rule in (("INVALID_COORDINATES", invalid), ("MISSING_OR_UNKNOWN_CITY", lambda e: warns(e["city"]))):
            opened = None
            for e in [*es, None]:
                has = e is not None and e["nop"] != "delete" and rule(e)
                if opened and not has:
                    want.append(dict(
                        object_id=o, defect=defect, opened_edit_id=opened["edit_id"], opened_at=opened["edited_at"], opened_by=opened["editor"],
                        closed_edit_id=e and e["edit_id"], closed_at=e and e["edited_at"], closed_by=e and e["editor"],
                        ending="OPEN" if e is None else "DELETED" if e["nop"] == "delete" else "REPAIRED",
                        open_seconds=e and (e["edited_at"] - opened["edited_at"]) / dt.timedelta(seconds=1)))
                    opened = None
                elif has and not opened:
                    opened = e
    assert_same(eq.defect_repair_times(spark, model.root), want)


def test_value_provenance(spark, model, known):
    same = lambda a, b: a == b or (a != a and b != b and a is not None and b is not None)
    want = []
    for o, es in known.items():
        if es[-1]["nop"] == "delete":
            continue
        for f in (*FIELDS, "longitude", "latitude"):
            i = len(es) - 1
            while i and es[i - 1]["nop"] != "delete" and same(es[i - 1][f], es[-1][f]):
                i -= 1
            want.append(dict(object_id=o, field=f, edit_id=es[i]["edit_id"], edited_at=es[i]["edited_at"], editor=es[i]["editor"]))
    assert_same(eq.value_provenance(spark, model.root), want)


def test_quarantine_point_recovery(spark, model):
    valid = defaultdict(dict)
    for r in sorted(model.valid, key=lambda r: (r["page_no"], r["position"])):
        valid[r["object_id"]].setdefault(r["run_id"], (r["longitude"], r["latitude"]))
    want = []
    for r in model.graded:
        if r["outcome"] == "QUARANTINE":
            runs = [n for n in valid.get(r["object_id"], {}) if n < r["run_id"]] if r["object_id"] is not None else []
            point = valid[r["object_id"]][max(runs)] if runs else (None, None)
            want.append(dict(r, ingest_run_id=r["run_id"], source_run_id=max(runs, default=None), suggested_longitude=point[0], suggested_latitude=point[1]))
    assert_same(aq.quarantine_point_recovery(spark, model.root), want)


def test_unpublished_chapters(spark, model):
    seen = defaultdict(list)
    for r in sorted(model.elements, key=lambda r: (r["page_no"], r["position"])):
        if r["object_id"] is not None:
            seen[r["object_id"]].append(r)
    valid = defaultdict(set)
    for r in model.valid:
        valid[r["object_id"]].add(r["run_id"])
    want = []
    for o, rs in seen.items():
        if model.latest not in valid[o]:
            now, last = [r for r in rs if r["run_id"] == model.latest], max(r["run_id"] for r in rs)
            reason = "QUARANTINED" if any(r["state"] in SCOPE for r in now) else "OUT_OF_SCOPE" if now else "VANISHED"
            want.append(dict(object_id=o, reason=reason, last_seen_run=last, last_state=next(r["state"] for r in rs if r["run_id"] == last),
                             last_valid_run=max(valid[o], default=None)))
    assert_same(aq.unpublished_chapters(spark, model.root), want)


def test_quarantine_trend_by_reason(spark, model):
    want, before = [], None
    for run in model.successful:
        c = model.counts[run]
        n = c["rows_quarantined"]
        want.append(dict(run_id=run, reason_code="INVALID_COORDINATES", quarantined=n, share=n / c["rows_in"] if c["rows_in"] else None,
                         change=None if before is None else n - before))
        before = n
    assert_same(aq.quarantine_trend_by_reason(spark, model.root), want)
