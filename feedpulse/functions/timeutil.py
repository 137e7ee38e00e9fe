"""Time expressions.

All ``*_utc`` columns are ``TIMESTAMP_NTZ`` holding UTC wall time; ``*_tz``
columns are ``TIMESTAMP`` instants.  With the session zone pinned to UTC the
two convert without shifting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_lit(value: _dt.datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a UTC wall time."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", ""))
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def to_ntz(c: ColumnOrName) -> Column:
    """Instant (``TIMESTAMP``) to its UTC wall time (``TIMESTAMP_NTZ``)."""
    return col(c).cast("timestamp_ntz")


def trunc_ntz(unit: str, c: ColumnOrName) -> Column:
    """``date_trunc`` that keeps the ``TIMESTAMP_NTZ`` type."""
    return F.date_trunc(unit, col(c)).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed whole seconds ``end - start`` after cutting both to the second.

    Counts second boundaries crossed, so 00.9 -> 01.1 is one second.
    """
    return F.timestamp_diff("SECOND", trunc_ntz("second", start), trunc_ntz("second", end))


def add_minutes(c: ColumnOrName, minutes: int | Column) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(int(minutes))
    return F.timestamp_add("MINUTE", m, col(c))


def clock_bucket_start(c: ColumnOrName, minutes: int = 5) -> Column:
    """Start of the clock-aligned bucket: the minute cut to a multiple of
    ``minutes`` within its hour."""
    m = col(c)
    hour = trunc_ntz("hour", m)
    offset = (F.floor(F.minute(m) / F.lit(minutes)) * F.lit(minutes)).cast("int")
    return F.timestamp_add("MINUTE", offset, hour)


def minute_of_day(c: ColumnOrName) -> Column:
    m = col(c)
    return F.hour(m) * 60 + F.minute(m)


def parse_hhmm(value: str) -> int:
    """'07:00' -> minutes after midnight."""
    hh, mm = value.split(":")[:2]
    return int(hh) * 60 + int(mm)


def floor_minute(value: _dt.datetime) -> _dt.datetime:
    return value.replace(second=0, microsecond=0)
