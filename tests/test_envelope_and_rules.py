"""Page parsing and quality rules on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.rules import invalid_coordinates, missing_city
from tessera.operators import features as feat
from tessera.operators import grading
from tessera.sources.envelope import feature_record, parse_pages, scan_body
from tessera.sources.pages import landed_pages, run_gate

# Response bodies below are made up for the tests.
GOOD = ('{"objectIdFieldName":"OBJECTID","features":[ {"attributes":{"OBJECTID":7,"ChapterID":" ca-7",'
        '"University_Chapter":"Côte  Chapter","City":" Unknown ","State":"CA"},"geometry":{"x":-118.250,"y":"34.5"}},'
        'null,\n {"attributes":{"OBJECTID":"8","State":"CA","City":"\\t"},"geometry":{"x":NaN,"y":90}},'
        '{"attributes":{"OBJECTID":9,"State":"CA","City":"Unknown City"}},'
        '{"attributes":{"OBJECTID":10,"State":"CA","City":"x"},"geometry":{"x":"n/a","y":""}}]}')


@pytest.mark.parametrize("body,status", [
    (None, "corrupt"),
    ("", "corrupt"),
    ("<html><body>504 Gateway Time-out</body></html>", "corrupt"),
    ('{"features":[{"a":1}', "corrupt"),
    ('{"features":[]} trailing', "corrupt"),
    ("[1, 2]", "corrupt"),
    ('{"error":{"code":400}}', "error"),
    ('{"error":null,"features":[{}]}', "error"),
    ('{"Features":[{}]}', "no_features"),
    ('{"features":null}', "no_features"),
    ('{"features":{"a":1}}', "no_features"),
    ('{"features":[]}', "empty"),
    ('  {"features":[null]}\n', "ok"),
    (GOOD, "ok"),
])
def test_body_status(body, status):
    assert scan_body(body)[0] == status


def test_element_spans_and_values():
    status, spans = scan_body(GOOD)
    assert status == "ok" and len(spans) == 5
    raw = [GOOD[a:b] for a, b, _ in spans]
    assert raw[1] == "null"
    assert raw[0].startswith('{"attributes"') and '"x":-118.250' in raw[0]
    for text, (_, _, value) in zip(raw, spans):
        assert json.loads(text) == value or (value is not None and "NaN" in text)
    recs = [feature_record(p, v) for p, (_, _, v) in enumerate(spans)]
    first, null, nan_row, no_geom, bad_text = recs
    assert (first["object_id"], first["chapter_id"], first["city"]) == (7, " ca-7", " Unknown ")
    assert (first["longitude"], first["latitude"]) == (-118.25, 34.5)
    assert null["is_null"] and null["object_id"] is None and null["x_kind"] == "absent"
    assert nan_row["object_id"] is None and math.isnan(nan_row["longitude"]) and nan_row["latitude"] == 90.0
    assert no_geom["x_kind"] == "absent" and no_geom["longitude"] is None
    assert bad_text["x_kind"] == bad_text["y_kind"] == "not_numeric"


@pytest.mark.parametrize("text,number", [
    ("-118.25", -118.25), ("1.2e1", 12.0), (" 5\n", 5.0), ("\t+.5E-1 ", 0.05), ("7.", 7.0),
    ("1 2", None), ("", None), (" ", None), (".", None), ("e5", None), ("1e", None), ("0x1F", None), ("\u0661", None),
    ("NaN", None), ("Infinity", None), ("1,5", None),
])
def test_numbers_given_as_text(text, number):
    rec = feature_record(0, {"geometry": {"x": text, "y": 1}})
    assert rec["longitude"] == number and rec["x_kind"] == ("number" if number is not None else "not_numeric")


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, run_id string, page_no int, requested_at timestamp, "
                                       "http_status int, body string")


T0 = dt.datetime(2026, 6, 1, 5, 0, 0)


def test_landing_choice_and_gate(spark):
    later = T0 + dt.timedelta(seconds=5)
    pages = _pages(spark, [
        (1, "r1", 0, T0, 200, '{"features":[null]}'),
        (2, "r1", 0, later, 200, '{"features":[null, null]}'),
        (3, "r1", 1, later, 504, "<html>gateway</html>"),
        (4, "r1", 1, later, 200, '{"features":[]}'),
        (5, "r2", 0, T0, 200, '{"error":{"code":1}}'),
        (6, "r3", 0, T0, 200, '{"features":[]}'),
        (7, "r4", 0, T0, 504, "<html>gateway</html>"),
        (8, "r5", 0, later, 200, '{"features":[1]}'),
        (9, "r5", 0, later, 200, '{"features":[1, 2, 3]}'),
    ])
    landed = {(r["run_id"], r["page_no"]): r["page_id"] for r in landed_pages(pages).collect()}
    assert landed == {("r1", 0): 2, ("r1", 1): 4, ("r2", 0): 5, ("r3", 0): 6, ("r5", 0): 9}
    runs = spark.createDataFrame([(r,) for r in ["r1", "r2", "r3", "r4", "r5", "r6"]], "run_id string")
    gate = {r["run_id"]: (r["pages"], r["features"], r["verdict"], r["reason"])
            for r in run_gate(parse_pages(landed_pages(pages)), runs).collect()}
    assert gate == {"r1": (2, 2, "PASS", None), "r2": (1, 0, "FAIL", "BAD_PAGE"),
                    "r3": (1, 0, "FAIL", "NO_RECORDS"), "r4": (0, 0, "FAIL", "NO_PAGES"),
                    "r5": (1, 3, "PASS", None), "r6": (0, 0, "FAIL", "NO_PAGES")}


COORDS = [
    (180.0, 90.0, False), (-180.0, -90.0, False), (0.0, 0.0, False),
    (180.25, 0.0, True), (-180.25, 0.0, True), (0.0, 90.5, True), (0.0, -90.5, True),
    (None, 0.0, True), (0.0, None, True), (float("nan"), 0.0, True), (0.0, float("inf"), True),
]


def test_coordinate_rule_edges(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in COORDS], "longitude double, latitude double")
    got = [r[0] for r in df.select(invalid_coordinates()).collect()]
    assert got == [e for _, _, e in COORDS]


CITIES = [(None, True), ("", True), ("   ", True), ("UNKNOWN", True), ("unknown", True), (" Unknown ", True),
          ("\t", False), ("\u00a0", False), ("Unknown City", False), ("Los Angeles", False)]


def test_city_rule_edges(spark):
    df = spark.createDataFrame([(c,) for c, _ in CITIES], "city string")
    assert [r[0] for r in df.select(missing_city()).collect()] == [w for _, w in CITIES]


def test_hard_rule_beats_soft_and_values_stay(spark):
    body = ('{"features":[{"attributes":{"OBJECTID":1,"State":"CA","City":"UNKNOWN"},"geometry":{"x":250,"y":100}},'
            '{"attributes":{"OBJECTID":2,"State":"CA","City":" Unknown "},"geometry":{"x":1,"y":2}},'
            '{"attributes":{"OBJECTID":3,"State":"ca","City":"A"},"geometry":{"x":1,"y":2}},'
            '{"attributes":{"OBJECTID":4,"State":"CA ","City":"A"},"geometry":{"x":1,"y":2}}]}')
    pages = _pages(spark, [(1, "r1", 0, T0, 200, body)])
    runs = spark.createDataFrame([("r1",)], "run_id string")
    parsed = parse_pages(landed_pages(pages))
    rows = feat.scope_filter(feat.feature_elements(parsed, run_gate(parsed, runs)))
    graded = {r["object_id"]: r for r in grading.graded(rows).collect()}
    assert set(graded) == {1, 2}
    assert graded[1]["outcome"] == "QUARANTINE" and graded[2]["outcome"] == "WARNING"
    silver = grading.silver_rows(grading.graded(rows), dt.datetime(2026, 1, 1)).collect()
    assert [(r["city"], r["dq_warnings"]) for r in silver] == [(" Unknown ", ["MISSING_OR_UNKNOWN_CITY"])]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True), st.integers(-500, 500),
                          st.text(max_size=5)), min_size=2, max_size=2),
       st.one_of(st.none(), st.text(max_size=8)))
def test_scan_agrees_with_json_module(coords, city):
    feature = {"attributes": {"OBJECTID": 1, "City": city, "State": "CA"},
               "geometry": {"x": coords[0], "y": coords[1]}}
    body = json.dumps({"features": [feature, None]})
    status, spans = scan_body(body)
    assert status == "ok" and len(spans) == 2
    a, b, v = spans[0]
    assert body[a:b] == json.dumps(feature)
    rec = feature_record(0, v)
    assert rec["city"] == city
    for key, kind in (("x", rec["x_kind"]), ("y", rec["y_kind"])):
        value = feature["geometry"][key]
        if value is None:
            assert kind == "absent"
        elif isinstance(value, str):
            assert kind in ("number", "not_numeric")
        else:
            assert kind == "number"


def test_rejected_elements_keep_their_source_text(spark):
    from tessera.operators import grading as gr

    # Made-up body with characters outside the basic plane before the rejected element.
    body = ('{"features":[{"attributes":{"OBJECTID":1,"State":"CA","City":"\U0001F3D4 Ridge é"},'
            '"geometry":{"x":1,"y":2}}, {"attributes":{"OBJECTID":2,"State":"CA","City":"\U0001F30A"},'
            '"geometry":{"x":500,"y":2.50}}]}')
    pages = _pages(spark, [(1, "r1", 0, T0, 200, body)])
    runs = spark.createDataFrame([("r1",)], "run_id string")
    landed = landed_pages(pages)
    parsed = parse_pages(landed, extras=("raw_feature",))
    rows = grading.graded(feat.scope_filter(feat.feature_elements(parsed, run_gate(parsed, runs))))
    quarantine = gr.quarantine_rows(rows, dt.datetime(2026, 1, 1), keep=("raw_feature",))
    raw = [r["raw_feature"] for r in quarantine.collect()]
    assert raw == ['{"attributes":{"OBJECTID":2,"State":"CA","City":"\U0001F30A"},"geometry":{"x":500,"y":2.50}}']


def test_half_surrogate_pairs_do_not_fail_a_page():
    import pyarrow as pa

    from tessera.sources.envelope import page_parser

    # Made-up page: a name and a key each hold an escape that is no character by itself.
    body = r'{"features": [{"attributes": {"OBJECTID": 1, "University_Chapter": "a\ud83d", "k\ude00": 1}}, {"attributes": {"OBJECTID": 2}}]}'
    page = pa.RecordBatch.from_pylist([{"run_id": "r", "page_no": 0, "page_id": 1, "body": body}])
    rows = next(page_parser(("attributes",))(iter([page]))).to_pylist()[0]["features"]
    assert [r["object_id"] for r in rows] == [1, 2]
    assert rows[0]["chapter_name"] == "a\ufffd" and "k\ufffd" in rows[0]["attr_keys"]
    assert dict(rows[0]["attributes"]) == {"OBJECTID": "1", "University_Chapter": "a\ufffd", "k\ufffd": "1"}


def test_the_parser_holds_a_bounded_part_of_many_or_long_pages(spark):
    import json

    import pyarrow as pa

    from tessera.sources.envelope import page_parser

    # Made-up pages: 400 of some 12 kB each, and one of over 2 MB.
    def body(ids):
        return json.dumps({"features": [{"attributes": {"OBJECTID": i, "City": "x" * 150}} for i in ids], "more": False})

    bodies = [body(range(60))] * 400 + [body(range(11_000))]
    page = pa.RecordBatch.from_pylist([{"run_id": "r", "page_no": n, "page_id": n, "body": b} for n, b in enumerate(bodies)])
    made = list(page_parser(("raw_feature", "parse_ns"))(iter([page])))
    assert max(sum(len(f) for f in b["features"].to_pylist()) for b in made) <= 6_000
    rows = [r for b in made for r in b.to_pylist()]
    assert [r["feature_count"] for r in rows if r["feature_count"] is not None] == [60] * 400 + [11_000]
    long = [f for r in rows if r["page_no"] == 400 for f in r["features"]]
    assert [(f["position"], f["object_id"]) for f in long] == [(i, i) for i in range(11_000)]
    assert json.loads(long[-1]["raw_feature"])["attributes"]["OBJECTID"] == 10_999

    pages = _pages(spark, [(1, "r", 0, T0, 200, bodies[-1]), (2, "bad", 0, T0, 200, bodies[-1][:-1])])
    runs = spark.createDataFrame([("r",), ("bad",)], "run_id string")
    gate = {g.run_id: (g.pages, g.features, g.verdict) for g in run_gate(parse_pages(landed_pages(pages)), runs).collect()}
    assert gate == {"r": (1, 11_000, "PASS"), "bad": (1, 0, "FAIL")}
