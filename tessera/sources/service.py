"""A Spark data source that fetches a complete snapshot from a feature service, many pages at a time.

The service is first asked for the ids of all matching features and for their number. The ids
are dealt into partitions, and each task requests its own. A service may answer with fewer
features than asked for, in any order; the task then asks for the rest. A response that fails,
brings nothing new, or holds a feature twice raises, which fails the task (Spark retries it)
and finally the scan: no snapshot is read with a feature missing or repeated.

Options:

* ``url``: the service's query endpoint;
* ``where``: which features to fetch, for example ``State IN ('CA','OR','WA')`` (all by default);
* ``run_id``: the run the pages belong to;
* ``page_size``: how many features to ask for at a time (1000); ``id_field`` (``OBJECTID``);
  ``timeout`` of a request in seconds (60).

Usage::

    spark.dataSource.register(FeatureServiceSource)
    pages = spark.read.format("feature_service").option("url", url).option("run_id", run_id).load()

A service with another way of asking is a subclass of the reader that replaces ``ask``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

PAGE_SCHEMA = "run_id string, page_no int, page_id bigint, requested_at timestamp, http_status int, body string"


class FeaturePartition(InputPartition):
    """Ids to fetch, and the place of the first one among all ids."""

    def __init__(self, first: int, ids: list[int]):
        super().__init__(first)
        self.first, self.ids = first, ids


class FeatureServiceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def ask(self, request: dict[str, str]) -> str:
        """The service's answer to a request, as text."""
        data = urllib.parse.urlencode({"f": "json"} | request).encode()
        with urllib.request.urlopen(self.options["url"], data, timeout=float(self.options.get("timeout", "60"))) as r:
            if r.status != 200:
                raise OSError(f"the service answered with HTTP status {r.status}")
            return r.read().decode("utf-8")

    def _answer(self, request: dict[str, str]) -> tuple[str, dict]:
        text = self.ask(request)
        answer = json.loads(text)  # an unreadable answer fails the scan
        if not isinstance(answer, dict) or "error" in answer:
            raise OSError(f"the service refused a request: {text[:200]}")
        return text, answer

    def partitions(self) -> list[FeaturePartition]:
        where = {"where": self.options.get("where", "1=1")}
        ids = sorted(self._answer(where | {"returnIdsOnly": "true"})[1]["objectIds"] or [])
        count = self._answer(where | {"returnCountOnly": "true"})[1]["count"]
        if count != len(set(ids)):
            raise OSError(f"the service counts {count} features, but lists {len(set(ids))} ids")
        size = int(self.options.get("page_size", "1000"))
        return [FeaturePartition(i, ids[i:i + size]) for i in range(0, len(ids), size)] or [FeaturePartition(0, [])]

    def read(self, partition: FeaturePartition):
        field, run = self.options.get("id_field", "OBJECTID"), self.options.get("run_id")
        wanted = set(partition.ids)
        while wanted:
            requested = dt.datetime.now(dt.timezone.utc)
            text, page = self._answer({"objectIds": ",".join(map(str, sorted(wanted))), "outFields": "*", "returnGeometry": "true"})
            found = [f["attributes"][field] for f in page.get("features") or []]
            if not found:
                raise OSError(f"{len(wanted)} features are missing, the first with id {min(wanted)}")
            if len(set(found)) < len(found) or not wanted.issuperset(found):
                raise OSError("the service returned a feature twice, or one that was not asked for")
            number = partition.first + len(partition.ids) - len(wanted)
            page_id = int.from_bytes(hashlib.blake2b(f"{run}/{number}".encode(), digest_size=8).digest(), "big", signed=True)
            yield run, number, page_id, requested, 200, text
            wanted.difference_update(found)


class FeatureServiceSource(DataSource):
    reader_class = FeatureServiceReader

    @classmethod
    def name(cls) -> str:
        return "feature_service"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return self.reader_class(dict(self.options))
