"""Parse landed feature-service response bodies.

Each landed page holds one response body as text. It is parsed once, on the executors,
into a page-level status and one struct per element of its ``features`` array.

Spark's JSON functions are not used for this step on purpose: ``from_json`` re-serialises
nested values (so the element's source text and number spelling are lost), cannot tell the
bare token ``NaN`` from the string ``"NaN"``, and accepts trailing text after the object.
The per-body helper below is a small tokenizer walk over Python's C JSON scanner; it runs
inside ``mapInArrow`` on Arrow batches, so Spark still partitions and schedules the work.
"""

from __future__ import annotations

import codecs
import json
import re
import time
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.functions.batches import parts

# Page parse status values, in the order they are tested.
STATUS_CORRUPT = "corrupt"
STATUS_ERROR = "error"
STATUS_NO_FEATURES = "no_features"
STATUS_EMPTY = "empty"
STATUS_OK = "ok"

# Coordinate value kinds before range checks.
KIND_ABSENT = "absent"
KIND_NOT_NUMERIC = "not_numeric"
KIND_NUMBER = "number"

_WS = re.compile(r"[ \t\n\r]*")
# A string counts as a coordinate when it holds one decimal number, with or without an
# exponent, and nothing else but white space around it.
_DECIMAL = re.compile(r"[ \t\r\n]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t\r\n]*")
_DECODER = json.JSONDecoder()
_SCAN = _DECODER.scan_once
_SCANSTRING = json.decoder.scanstring
_INT64_MIN, _INT64_MAX = -(2 ** 63), 2 ** 63 - 1

#: Bytes of page text, and elements of a longer page, whose parsed values are held at a time.
PAGE_PART, ELEMENTS = 1_000_000, 5_000

FEATURE_STRUCT = pa.struct([
    ("position", pa.int32()),
    ("is_null", pa.bool_()),
    ("has_attributes", pa.bool_()),
    ("attr_keys", pa.list_(pa.string())),
    ("object_id", pa.int64()),
    ("chapter_id", pa.string()),
    ("chapter_name", pa.string()),
    ("city", pa.string()),
    ("state", pa.string()),
    ("x_kind", pa.string()),
    ("longitude", pa.float64()),
    ("y_kind", pa.string()),
    ("latitude", pa.float64()),
])

FEATURE_DDL = ("position:int, is_null:boolean, has_attributes:boolean, attr_keys:array<string>, object_id:bigint, "
               "chapter_id:string, chapter_name:string, city:string, state:string, x_kind:string, longitude:double, "
               "y_kind:string, latitude:double")

# Fields that the parser adds to each element on request: its source text, character for character,
# all its attributes as text, and its share of the nanoseconds that its page took to parse.
EXTRAS = {
    "raw_feature": (pa.string(), "string"),
    "attributes": (pa.map_(pa.string(), pa.string()), "map<string,string>"),
    "parse_ns": (pa.int64(), "bigint"),
}

_TEXT_FIELDS = (("ChapterID", "chapter_id"), ("University_Chapter", "chapter_name"),
                ("City", "city"), ("State", "state"))


def _whole(s: str | None) -> str | None:
    """``s`` with half surrogate pairs, which JSON escapes can spell but UTF-8 cannot, replaced."""
    return s if s is None or s.isascii() else s.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _skip(s: str, i: int) -> int:
    return _WS.match(s, i).end()


def _elements(s: str, i: int) -> Iterator[tuple[int, int, object]]:
    """``start, end, value`` of each element of the array starting at ``s[i] == '['``."""
    i = _skip(s, i + 1)
    while s[i] != "]":
        value, end = _SCAN(s, i)
        yield i, end, value
        i = _skip(s, end)
        if s[i] == ",":
            i = _skip(s, i + 1)
            if s[i] == "]":
                raise ValueError("bad array")
        elif s[i] != "]":
            raise ValueError("bad array")


def classify_body(s: str | None, spans: list | None = None) -> tuple[str, int, int]:
    """The status of one body, its number of features, and where its features array starts.

    The body must be exactly one JSON object (surrounding whitespace allowed). The bare
    tokens ``NaN`` and ``Infinity`` are numbers. A key ``error`` marks an error body; a
    ``features`` key that is missing, null or not an array gives ``no_features``. ``spans``
    receives the elements of the array; without it they are read, but not held.
    """
    if s is None:
        return STATUS_CORRUPT, 0, 0
    count = start = None
    has_error = False
    try:
        i = _skip(s, 0)
        if s[i] != "{":
            return STATUS_CORRUPT, 0, 0
        i = _skip(s, i + 1)
        if s[i] == "}":
            i += 1
        else:
            while True:
                if s[i] != '"':
                    raise ValueError("bad key")
                key, i = _SCANSTRING(s, i + 1)
                i = _skip(s, i)
                if s[i] != ":":
                    raise ValueError("bad separator")
                i = _skip(s, i + 1)
                if key == "features":  # the last one counts
                    count = None
                    if spans is not None:
                        spans.clear()
                if key == "features" and s[i] == "[":
                    count, start, end = 0, i, i + 1
                    for element in _elements(s, i):
                        count, end = count + 1, element[1]
                        if spans is not None:
                            spans.append(element)
                    i = _skip(s, end) + 1
                else:
                    _, i = _SCAN(s, i)
                if key == "error":
                    has_error = True
                i = _skip(s, i)
                if s[i] == ",":
                    i = _skip(s, i + 1)
                elif s[i] == "}":
                    i += 1
                    break
                else:
                    raise ValueError("bad object")
        if _skip(s, i) != len(s):
            return STATUS_CORRUPT, 0, 0
    except (ValueError, StopIteration, IndexError, RuntimeError):  # a generator's StopIteration is a RuntimeError
        return STATUS_CORRUPT, 0, 0
    if has_error:
        return STATUS_ERROR, 0, 0
    if count is None:
        return STATUS_NO_FEATURES, 0, 0
    return (STATUS_OK if count else STATUS_EMPTY), count, start


def scan_body(s: str | None) -> tuple[str, list]:
    """The status of one body, see ``classify_body``, and its feature elements as ``[(start, end, value)]``."""
    spans = []
    status, _, _ = classify_body(s, spans)
    return status, spans if status == STATUS_OK else []


class LongBody:
    """A body in a file, read from its start to its end while little more than one value is held.

    It follows the rules of ``classify_body``.
    """

    #: Characters after a value that must be known, since a number or a word may go on.
    AHEAD = 16

    def __init__(self, file: BinaryIO, step: int = PAGE_PART):
        self.file, self.step = file, step
        self.counted = 0  # the features array that counts: the last one

    def _more(self) -> None:
        # A value that needs more text than is held gets twice as much each time.
        piece = self.file.read(max(self.step, len(self.s) - self.i))
        self.s, self.i, self.ended = self.s[self.i:] + self.decoder.decode(piece, not piece), 0, not piece

    def _next(self) -> str:
        """The next character that is not white space; nothing at the end."""
        self.i = _skip(self.s, self.i)
        while self.i == len(self.s) and not self.ended:
            self._more()
            self.i = _skip(self.s, self.i)
        return self.s[self.i:self.i + 1]

    def _take(self, allowed: str) -> str:
        c = self._next()
        if not c or c not in allowed:
            raise ValueError(f"expected one of {allowed}")
        self.i += 1
        return c

    def _value(self) -> tuple[str, object]:
        self._next()
        while True:
            known = len(self.s) if self.ended else len(self.s) - self.AHEAD
            try:
                value, end = _SCAN(self.s, self.i)
                if end <= known:
                    text, self.i = self.s[self.i:end], end
                    return text, value
            except StopIteration as e:
                if self.ended or e.value < known:
                    raise ValueError("no value") from e
            except json.JSONDecodeError as e:
                if self.ended or e.pos < known and not e.msg.startswith("Unterminated string"):
                    raise
            self._more()

    def _walk(self) -> Iterator[tuple[int, str]]:
        """The number of each array of features, from 1, with the text of each of its elements."""
        self.file.seek(0)
        self.decoder = codecs.getincrementaldecoder("utf-8")()
        self.s, self.i, self.ended = "", 0, False
        self.arrays, self.has_array, self.has_error = 0, False, False
        self._take("{")
        if self._next() == "}":
            self._take("}")
        else:
            going_on = True
            while going_on:
                if self._next() != '"':
                    raise ValueError("bad key")
                key = self._value()[1]
                self._take(":")
                self.has_error |= key == "error"
                if key == "features":
                    self.arrays, self.has_array = self.arrays + 1, self._next() == "["
                if key == "features" and self.has_array:
                    self._take("[")
                    if self._next() == "]":
                        self._take("]")
                    else:
                        yield self.arrays, self._value()[0]
                        while self._take(",]") == ",":
                            yield self.arrays, self._value()[0]
                else:
                    self._value()
                going_on = self._take(",}") == ","
        if self._next():
            raise ValueError("text after the object")

    def status(self) -> str:
        filled = 0
        try:
            for filled, _ in self._walk():
                pass
        except (ValueError, RecursionError):
            return STATUS_CORRUPT
        self.counted = self.arrays
        if self.has_error:
            return STATUS_ERROR
        if not self.has_array:
            return STATUS_NO_FEATURES
        return STATUS_OK if filled == self.counted else STATUS_EMPTY

    def features(self) -> Iterator[str]:
        """The source text of each feature, once ``status`` was ``ok``."""
        return (text for array, text in self._walk() if array == self.counted)


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _coordinate(geometry, key: str) -> tuple[str, float | None]:
    if not isinstance(geometry, dict):
        return KIND_ABSENT, None
    v = geometry.get(key)
    if v is None:
        return KIND_ABSENT, None
    if isinstance(v, bool):
        return KIND_NOT_NUMERIC, None
    if isinstance(v, (int, float)):
        try:
            return KIND_NUMBER, float(v)
        except OverflowError:
            return KIND_NUMBER, float("inf") if v > 0 else float("-inf")
    if isinstance(v, str) and _DECIMAL.fullmatch(v):
        return KIND_NUMBER, float(v)
    return KIND_NOT_NUMERIC, None


def feature_record(position: int, value) -> dict:
    """Typed view of one ``features`` element."""
    attributes = value.get("attributes") if isinstance(value, dict) else None
    geometry = value.get("geometry") if isinstance(value, dict) else None
    attrs = attributes if isinstance(attributes, dict) else {}
    oid = attrs.get("OBJECTID")
    if not (isinstance(oid, int) and not isinstance(oid, bool) and _INT64_MIN <= oid <= _INT64_MAX):
        oid = None
    x_kind, lon = _coordinate(geometry, "x")
    y_kind, lat = _coordinate(geometry, "y")
    rec = {
        "position": position,
        "is_null": value is None,
        "has_attributes": isinstance(attributes, dict),
        "attr_keys": [_whole(k) for k in attributes] if isinstance(attributes, dict) else None,
        "object_id": oid,
        "x_kind": x_kind, "longitude": lon,
        "y_kind": y_kind, "latitude": lat,
    }
    for source, target in _TEXT_FIELDS:
        rec[target] = _whole(_as_text(attrs.get(source)))
    return rec


def _extra(name: str, text: str, value):
    if name == "raw_feature":
        return text
    attributes = value.get("attributes") if isinstance(value, dict) else None
    return list({_whole(k): _whole(_as_text(v)) for k, v in attributes.items()}.items()) if isinstance(attributes, dict) else None


def page_parser(extras: tuple[str, ...] = ()) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that parses pages, adding the given ``EXTRAS`` to each element.

    It holds the parsed elements of about ``PAGE_PART`` bytes of text at a time. The elements of a
    longer page follow in rows of their own, whose ``feature_count`` is null.
    """
    element = pa.struct([*FEATURE_STRUCT, *((e, EXTRAS[e][0]) for e in extras)])

    def records(body: str, first: int, spans: Iterable[tuple], started: int) -> list[dict]:
        found = [feature_record(p, v) | {e: _extra(e, body[a:b], v) for e in extras if e != "parse_ns"}
                 for p, (a, b, v) in enumerate(spans, first)]
        if "parse_ns" in extras and found:
            share = (time.perf_counter_ns() - started) // len(found)
            found = [r | {"parse_ns": share} for r in found]
        return found

    def made(pages: pa.RecordBatch, statuses: list, counts: list, features: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pages.column("run_id"), pages.column("page_no"), pages.column("page_id"),
             pa.array(statuses, pa.string()), pa.array(counts, pa.int64()), pa.array(features, pa.list_(element))],
            names=["run_id", "page_no", "page_id", "parse_status", "feature_count", "features"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "body", PAGE_PART):
            statuses, counts, features = [], [], []
            for n, body in enumerate(batch.column("body").to_pylist()):
                started, spans = time.perf_counter_ns(), []
                long = body is not None and len(body) > PAGE_PART
                status, count, start = classify_body(body, None if long else spans)
                statuses.append(status)
                counts.append(count)
                features.append(records(body, 0, spans, started) if status == STATUS_OK else [])
                if long and status == STATUS_OK:
                    elements = _elements(body, start)
                    for first in range(0, count, ELEMENTS):
                        some = records(body, first, islice(elements, ELEMENTS), started)
                        yield made(batch.slice(n, 1), [status], [None], [some])
                        started = time.perf_counter_ns()
            yield made(batch, statuses, counts, features)

    return parse


def _classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches, "body", PAGE_PART):
        found = [classify_body(body) for body in batch.column("body").to_pylist()]
        yield (batch.append_column("parse_status", pa.array([status for status, _, _ in found], pa.string()))
               .append_column("feature_count", pa.array([count for _, count, _ in found], pa.int64())))


def spread(pages: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Give the Python parser at least one task per core.

    A table stored as one large row group is scanned by a single task; then the pages are
    spread over the default parallelism before parsing: round-robin, or hashed on ``by``
    when the output is written partitioned by those columns (one file per partition value
    and task). Inputs that already have that many partitions (any large table) are left as
    they are, with no shuffle.
    """
    target = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < target:
        return pages.repartition(target, *by)
    return pages


def with_envelope_status(pages: DataFrame, spread_by: tuple[str, ...] = ()) -> DataFrame:
    """``pages`` with ``parse_status`` and ``feature_count`` appended; other columns unchanged.

    Used when landing, so the batch gate can later read two narrow columns instead of
    parsing the bodies again.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields)
    return spread(pages, spread_by).mapInArrow(_classify_batches, ddl + ", parse_status string, feature_count bigint")


def parse_pages(pages: DataFrame, spread_by: tuple[str, ...] = (), extras: tuple[str, ...] = ()) -> DataFrame:
    """One row per input page: ``run_id, page_no, page_id, parse_status, feature_count, features``.

    ``features`` is empty unless the page parsed as ``ok``. A page of more than ``PAGE_PART`` bytes has its
    features in further rows, whose ``feature_count`` is null. ``extras`` names fields of ``EXTRAS``
    that each element carries as well.
    """
    narrow = pages.select("run_id", pages["page_no"].cast("int").alias("page_no"),
                          pages["page_id"].cast("bigint").alias("page_id"), "body")
    fields = ", ".join([FEATURE_DDL, *(f"{e}:{EXTRAS[e][1]}" for e in extras)])
    return spread(narrow, spread_by).mapInArrow(page_parser(extras), (
        "run_id string, page_no int, page_id bigint, parse_status string, feature_count bigint, "
        f"features array<struct<{fields}>>"))
