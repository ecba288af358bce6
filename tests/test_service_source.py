"""Fetching complete snapshots from made-up feature services, and importing made-up run folders."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pytest
from tessera.sources.service import FeatureServiceReader, FeatureServiceSource

RUN = "20260601_050000_00000000"


def service(fault: str = "") -> type[FeatureServiceSource]:
    """A service of 130 features that returns at most 7 at a time, last ones first, with one fault."""
    def feature(i: int) -> dict:
        return {"attributes": {"OBJECTID": i, "ChapterID": f"C{i}", "City": "Elm" if i % 5 else " ", "State": "CA"},
                "geometry": {"x": -120.5 if i % 10 else 999, "y": 35.25}}

    class Reader(FeatureServiceReader):
        def ask(self, request: dict[str, str]) -> str:
            ids = list(range(1000, 1130)) if fault != "empty" else []
            if "returnIdsOnly" in request:
                assert request["where"] == self.options["where"]
                return json.dumps({"objectIds": ids[::-1]})
            if "returnCountOnly" in request:
                return json.dumps({"count": len(ids) + (fault == "count")})
            found = sorted(map(int, request["objectIds"].split(",")), reverse=True)
            if fault == "missing":
                found = [i for i in found if i != 1042]
            if 1042 in found[:7]:
                if fault == "status":
                    raise OSError("HTTP status 504")
                if fault == "error":
                    return '{"error":{"code":400}}'
                if fault == "truncated":
                    return '{"features":[{"attributes"'
                if fault == "repeated":
                    found.insert(0, 1042)
                if fault == "stranger":
                    found.insert(0, 7)
            return json.dumps({"exceededTransferLimit": len(found) > 7, "features": list(map(feature, found[:7]))})

    class Service(FeatureServiceSource):
        reader_class = Reader

        @classmethod
        def name(cls) -> str:
            return f"service_{fault or 'sound'}"

    return Service


def test_ids_are_dealt_into_partitions_and_short_answers_completed(spark):
    spark.dataSource.register(service())
    pages = spark.read.format("service_sound").options(run_id=RUN, page_size=50, where="State = 'CA'").load()
    assert pages.rdd.getNumPartitions() == 3
    rows = sorted(pages.collect(), key=lambda r: r.page_no)
    ids = [f["attributes"]["OBJECTID"] for r in rows for f in json.loads(r.body)["features"]]
    assert sorted(ids) == list(range(1000, 1130))
    assert len({r.page_no for r in rows}) == len({r.page_id for r in rows}) == len(rows) == 21
