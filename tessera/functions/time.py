"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever ``spark.sql.session.timeZone`` says."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_plus(day: Column | str, seconds: int) -> Column:
    """Timestamp of ``seconds`` after midnight UTC of ``day``."""
    micros = F.unix_date(_c(day)).cast("bigint") * F.lit(MICROS_PER_DAY) + F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double with microsecond precision."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))).cast("double") / F.lit(1e6)
