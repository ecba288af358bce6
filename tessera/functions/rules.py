"""Quality rules as two-valued Spark ``Column`` expressions.

Every rule evaluates to true or false, never null, so a rule and its negation together
cover every row. They are plain built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.spec import SPEC, ProductSpec


def in_range(c: Column, lo: float, hi: float) -> Column:
    """True when ``c`` is a number within ``[lo, hi]``; false for null, NaN and infinities."""
    return F.coalesce(c.between(F.lit(lo), F.lit(hi)) & ~F.isnan(c), F.lit(False))


def invalid_coordinates(lon: Column | str = "longitude", lat: Column | str = "latitude",
                        spec: ProductSpec = SPEC) -> Column:
    """Hard rule: a coordinate is missing, NaN, infinite or outside its inclusive bounds."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    return ~(in_range(lon, *spec.lon_bounds) & in_range(lat, *spec.lat_bounds))


def missing_city(city: Column | str = "city", spec: ProductSpec = SPEC) -> Column:
    """Soft rule: city is null, or blank/placeholder once ordinary spaces are trimmed.

    Only U+0020 is trimmed, so a tab or a no-break space is a real value.
    """
    city = F.col(city) if isinstance(city, str) else city
    cleaned = F.lower(F.trim(city, F.lit(" ")))
    return F.coalesce(cleaned.isin(*spec.city_placeholders), F.lit(True))


def in_scope(state: Column | str = "state", spec: ProductSpec = SPEC) -> Column:
    """Exact membership of the product's states; null is out of scope."""
    state = F.col(state) if isinstance(state, str) else state
    return F.coalesce(state.isin(*spec.scope), F.lit(False))


def outcome(lon: Column | str = "longitude", lat: Column | str = "latitude",
            city: Column | str = "city", spec: ProductSpec = SPEC) -> Column:
    """QUARANTINE when the hard rule fires, else WARNING when the soft rule fires, else OK."""
    return (F.when(invalid_coordinates(lon, lat, spec), F.lit(spec.status_quarantine))
            .when(missing_city(city, spec), F.lit(spec.status_warning))
            .otherwise(F.lit(spec.status_ok)))


def normalized_op(op: Column | str = "op") -> Column:
    """Change-feed operation trimmed of whitespace and lower-cased."""
    op = F.col(op) if isinstance(op, str) else op
    return F.lower(F.trim(op))
