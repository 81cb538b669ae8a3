"""Deterministic surrogate keys and UTC time texts, as built-in column expressions.

A surrogate key is the first 15 hex digits (60 bits) of the MD5 of a UTF-8
text, read as a base-16 integer, so it is always non-negative and DuckDB or
any other engine can reproduce it.  Type 1 members hash their natural key;
Type 2 versions hash ``natural_key || '|' || valid_from`` with the time in UTC
to the microsecond, so two versions in the same second still differ.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_SK = 0


def _epoch_ntz() -> Column:
    # The wall-clock origin for turning an instant into its UTC wall time
    # without depending on the session time zone.
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(text: Column | str) -> Column:
    """SK(x): first 15 hex digits of md5(UTF-8 x) as a base-16 bigint."""
    return F.conv(F.substring(F.md5(_col(text)), 1, 15), 16, 10).cast("long")


def utc_wall(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (NULL stays NULL)."""
    return F.to_date(utc_wall(ts))


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of an instant, in UTC."""
    return F.date_format(utc_wall(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def version_key(natural_key: Column | str, valid_from: Column | str) -> Column:
    """Key of a Type 2 version: SK(natural key || '|' || UTC valid_from)."""
    return surrogate_key(F.concat(_col(natural_key), F.lit("|"), utc_text(valid_from)))


def month_of(date: Column | str) -> Column:
    """``yyyy-MM`` of a date, NULL for NULL."""
    return F.substring(_col(date).cast("string"), 1, 7)


def utc_instant(y: int, m: int, d: int, hh: int = 0, mm: int = 0, ss: int = 0) -> datetime:
    """An aware UTC datetime, the form every time parameter of the library takes."""
    return datetime(y, m, d, hh, mm, ss, tzinfo=timezone.utc)


def ts_literal(at: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    if at.tzinfo is None:
        raise ValueError("time parameters must be timezone-aware")
    delta = at - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
