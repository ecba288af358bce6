"""A plain-Python model of the snapshot chain, written straight from the rules.

It loads the raw tables with pyarrow and computes each layer with ordinary loops and
``json.loads``, so it shares no code with the Spark implementation. Tests compare the two.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import defaultdict
from functools import cached_property

import pyarrow.parquet as pq

SCOPE = ("CA", "OR", "WA")
EXPECTED = ("OBJECTID", "ChapterID", "University_Chapter", "City", "State", "EditDate")
DECIMAL = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def classify(body):
    if body is None:
        return "corrupt", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "corrupt", None
    if not isinstance(doc, dict):
        return "corrupt", None
    if "error" in doc:
        return "error", None
    f = doc.get("features")
    if not isinstance(f, list):
        return "no_features", None
    return ("empty" if not f else "ok"), f


def coordinate(geometry, key):
    """(kind, value): kind in absent, not_numeric, number."""
    if not isinstance(geometry, dict) or geometry.get(key) is None:
        return "absent", None
    v = geometry[key]
    if isinstance(v, bool):
        return "not_numeric", None
    if isinstance(v, (int, float)):
        return "number", float(v)
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        return "number", float(v)
    return "not_numeric", None


def text(v):
    return v if v is None or isinstance(v, str) else json.dumps(v)


def valid_coord(v, lo, hi):
    return v is not None and not math.isnan(v) and lo <= v <= hi


def invalid(r):
    return not (valid_coord(r["longitude"], -180, 180) and valid_coord(r["latitude"], -90, 90))


def warns(city):
    return city is None or city.strip(" ").lower() in ("", "unknown")


def outcome(r):
    return "QUARANTINE" if invalid(r) else ("WARNING" if warns(r["city"]) else "OK")


class Model:
    def __init__(self, root: str):
        self.root = root

    @cached_property
    def pages(self):
        return rows(self.root, "source_pages")

    @cached_property
    def runs(self):
        return rows(self.root, "ingest_runs")

    @cached_property
    def landed(self) -> dict:
        best = {}
        for p in self.pages:
            if p["http_status"] != 200:
                continue
            k = (p["run_id"], p["page_no"])
            if k not in best or (p["requested_at"], p["page_id"]) > (best[k]["requested_at"], best[k]["page_id"]):
                best[k] = p
        return best

    @cached_property
    def parsed(self) -> dict:
        out = {}
        for k, p in self.landed.items():
            status, feats = classify(p["body"])
            out[k] = (status, len(feats) if status in ("ok", "empty") else 0, feats or [])
        return out

    @cached_property
    def gate(self) -> dict:
        g = {}
        for r in self.runs:
            mine = [v for k, v in self.parsed.items() if k[0] == r["run_id"]]
            pages = len(mine)
            features = sum(v[1] for v in mine)
            if pages == 0:
                reason = "NO_PAGES"
            elif any(v[0] not in ("ok", "empty") for v in mine):
                reason = "BAD_PAGE"
            elif features == 0:
                reason = "NO_RECORDS"
            else:
                reason = None
            g[r["run_id"]] = dict(run_id=r["run_id"], pages=pages, features=features,
                                  verdict="FAIL" if reason else "PASS", reason=reason)
        return g

    @cached_property
    def successful(self) -> list[str]:
        return sorted(k for k, v in self.gate.items() if v["verdict"] == "PASS")

    @cached_property
    def latest(self) -> str:
        return max(self.successful)

    @cached_property
    def elements(self) -> list[dict]:
        ok = set(self.successful)
        out = []
        for (run, page), (status, _, feats) in self.parsed.items():
            if run not in ok:
                continue
            for pos, e in enumerate(feats):
                a = e.get("attributes") if isinstance(e, dict) else None
                g = e.get("geometry") if isinstance(e, dict) else None
                attrs = a if isinstance(a, dict) else {}
                oid = attrs.get("OBJECTID")
                xk, lon = coordinate(g, "x")
                yk, lat = coordinate(g, "y")
                out.append(dict(
                    run_id=run, page_no=page, position=pos, is_null=e is None,
                    object_id=oid if isinstance(oid, int) and not isinstance(oid, bool) else None,
                    chapter_id=text(attrs.get("ChapterID")), chapter_name=text(attrs.get("University_Chapter")),
                    city=text(attrs.get("City")), state=text(attrs.get("State")),
                    longitude=lon, latitude=lat, x_kind=xk, y_kind=yk,
                    attr_keys=list(a.keys()) if isinstance(a, dict) else None, element=e))
        return out

    @cached_property
    def in_scope(self) -> list[dict]:
        return [r for r in self.elements if r["state"] in SCOPE]

    @cached_property
    def graded(self) -> list[dict]:
        return [dict(r, outcome=outcome(r)) for r in self.in_scope]

    def of_latest(self, rs, col="run_id"):
        return [r for r in rs if r[col] == self.latest]

    @cached_property
    def counts(self) -> dict:
        c = {r: dict(rows_in=0, rows_ok=0, rows_warning=0, rows_quarantined=0) for r in self.successful}
        key = {"OK": "rows_ok", "WARNING": "rows_warning", "QUARANTINE": "rows_quarantined"}
        for r in self.graded:
            c[r["run_id"]]["rows_in"] += 1
            c[r["run_id"]][key[r["outcome"]]] += 1
        return c

    @property
    def valid(self):
        return [r for r in self.graded if r["outcome"] != "QUARANTINE"]


def normalize_name(s: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def components(edges: list[tuple]) -> dict:
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_link = defaultdict(list)
    for node, link in edges:
        find(node)
        by_link[link].append(node)
    for nodes in by_link.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for n in parent:
        groups[find(n)].add(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def haversine(lon1, lat1, lon2, lat2, r=6371.0088):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, max(0.0, a))))
