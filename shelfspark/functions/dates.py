"""Calendar helpers that turn report parameters into literal bounds.

Bounds are computed in Python and passed as TIMESTAMP_NTZ literals, so the
comparison on the raw column reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic; a day past the target month's end clamps to its last day."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def ts_literal(day: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal for midnight of `day` (or the given time)."""
    if not isinstance(day, dt.datetime):
        day = dt.datetime(day.year, day.month, day.day)
    return F.expr(f"TIMESTAMP_NTZ'{day.isoformat(sep=' ')}'")


def sql_ts(day: dt.date) -> str:
    return f"TIMESTAMP '{day.isoformat()} 00:00:00'"
