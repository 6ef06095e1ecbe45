"""ISO-week arithmetic.

Every job that reads "this week" takes one explicit ``as_of`` date and
works from the Monday of its ISO week; nothing reads the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | dt.datetime | str


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def iso_monday(as_of: DateLike) -> dt.date:
    """Monday of ``as_of``'s ISO week."""
    d = as_date(as_of)
    return d - dt.timedelta(days=d.weekday())


def scoring_window(as_of: DateLike, weeks: int = 52) -> tuple[dt.datetime, dt.datetime]:
    """Half-open window ``[M - 7*weeks days, M)`` of complete ISO weeks.

    ``M`` is 00:00 of the Monday of ``as_of``'s week.
    """
    end = dt.datetime.combine(iso_monday(as_of), dt.time())
    return end - dt.timedelta(days=7 * weeks), end


def timestamp_ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, free of any time-zone conversion.

    Comparing a TIMESTAMP_NTZ column with this literal keeps the column
    uncast, so the comparison reaches the Parquet scan as a pushed filter.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def monday_of(as_of: DateLike) -> Column:
    """DATE literal of the Monday of ``as_of``'s ISO week."""
    return F.lit(iso_monday(as_of).isoformat()).cast("date")


def week_start_date(col: Column) -> Column:
    """Monday (as a DATE) of the ISO week of a timestamp or date column."""
    return F.trunc(F.to_date(col), "week")
