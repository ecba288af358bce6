"""The product specification: names, scope, rule codes and layer columns.

Everything that is particular to the "University Chapters" product lives here, so
the operators stay generic over columns and values.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ProductSpec:
    """Static description of one curated point-feature product."""

    product: str = "University Chapters"
    # States the product serves; comparison is exact (no trimming or case folding).
    scope: tuple[str, ...] = ("CA", "OR", "WA")
    # Attribute keys the feature service is expected to send, in source layout order.
    expected_attributes: tuple[str, ...] = (
        "OBJECTID", "ChapterID", "University_Chapter", "City", "State", "EditDate",
    )
    # Source attribute -> flat column.
    field_map: tuple[tuple[str, str], ...] = (
        ("ChapterID", "chapter_id"),
        ("University_Chapter", "chapter_name"),
        ("City", "city"),
        ("State", "state"),
    )
    # Coordinate bounds, inclusive.
    lon_bounds: tuple[float, float] = (-180.0, 180.0)
    lat_bounds: tuple[float, float] = (-90.0, 90.0)
    # City values that count as missing once ordinary spaces are trimmed (case-insensitive).
    city_placeholders: tuple[str, ...] = ("", "unknown")
    # Rule codes and statuses.
    invalid_coordinates_code: str = "INVALID_COORDINATES"
    missing_city_code: str = "MISSING_OR_UNKNOWN_CITY"
    status_ok: str = "OK"
    status_warning: str = "WARNING"
    status_quarantine: str = "QUARANTINE"
    key: str = "chapter_id"
    # Daily publish deadline, seconds after midnight UTC.
    publish_deadline_seconds: int = 6 * 3600
    flat_columns: tuple[str, ...] = field(default=(
        "chapter_id", "chapter_name", "city", "state", "longitude", "latitude",
    ))


SPEC = ProductSpec()

# Columns of each layer, in output order.
FEATURE_COLUMNS = ["run_id", "page_no", "position", "object_id",
                   "chapter_id", "chapter_name", "city", "state", "longitude", "latitude"]
GRADED_COLUMNS = FEATURE_COLUMNS + ["outcome"]
QUARANTINE_COLUMNS = ["ingest_run_id", "page_no", "position", "chapter_id", "chapter_name", "city",
                      "state", "longitude", "latitude", "reason_code", "ingest_timestamp"]
SILVER_COLUMNS = ["chapter_id", "chapter_name", "city", "state", "longitude", "latitude",
                  "dq_status", "dq_warnings", "ingest_run_id", "page_no", "position",
                  "ingest_timestamp"]
GOLD_V1_COLUMNS = ["chapter_id", "chapter_name", "city", "state", "longitude", "latitude",
                   "dq_status", "dq_warnings", "published_timestamp", "data_product"]
MANIFEST_COLUMNS = ["run_id", "ingest_timestamp_utc", "record_count", "source", "states"]
