"""Time windows and UTC calendar fields.

Windows are closed ranges of instants.  Bounds are literal timestamps, so
Catalyst folds them and pushes the range into the Parquet scan, where row
groups outside it are skipped.  Calendar fields are derived in the session
time zone, which the readers pin to UTC.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default windows of the reports: calendar year 2022 and 2012 to 2022.
# The end bound is midnight at the start of 31 December, inclusive.
YEAR_2022 = ("2022-01-01 00:00:00", "2022-12-31 00:00:00")
YEARS_2012_2022 = ("2012-01-01 00:00:00", "2022-12-31 00:00:00")


def utc_instant(value: str | date | datetime) -> datetime:
    """A timezone-aware UTC datetime from a date, naive datetime or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value
    return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def within(ts: str | Column, start, end) -> Column:
    """Closed range ``start <= ts <= end``; a null ``ts`` is outside."""
    return _col(ts).between(F.lit(utc_instant(start)), F.lit(utc_instant(end)))


def since(ts: str | Column, start) -> Column:
    """Inclusive lower bound ``ts >= start``."""
    return _col(ts) >= F.lit(utc_instant(start))


def year_range(first_year: int, last_year: int) -> tuple[datetime, datetime]:
    """Whole calendar years, from 1 January 00:00 to 31 December 23:59:59.999999."""
    return (datetime(first_year, 1, 1, tzinfo=timezone.utc),
            datetime(last_year, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc))


def relative_years(ts: str | Column, as_of: date | None = None, years_back: int = 10) -> Column:
    """The calendar year of ``as_of`` back to ``years_back`` years before it.

    ``years_back=10`` spans eleven calendar years and 0 the current year
    alone.  Without ``as_of`` the bound follows the query's current date,
    which Catalyst folds into a constant before the scan.
    """
    if as_of is not None:
        lo, hi = year_range(as_of.year - years_back, as_of.year)
        return within(ts, lo, hi)
    year = F.year(F.current_date())
    lo = F.make_timestamp(year - years_back, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp(year, F.lit(12), F.lit(31), F.lit(23), F.lit(59), F.lit(59.999999))
    return _col(ts).between(lo, hi)


def utc_year(ts: str | Column = "creation_date") -> Column:
    return F.year(_col(ts)).cast("bigint")


def utc_month(ts: str | Column = "creation_date") -> Column:
    return F.month(_col(ts)).cast("bigint")


def utc_hour(ts: str | Column = "creation_date") -> Column:
    return F.hour(_col(ts)).cast("bigint")


def utc_day_of_week(ts: str | Column = "creation_date") -> Column:
    """1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(ts)).cast("bigint")


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference in microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference in seconds as a double (one division of the exact microseconds)."""
    return micros_between(later, earlier) / F.lit(1_000_000.0)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference in hours as a double (one division of the exact microseconds)."""
    return micros_between(later, earlier) / F.lit(3_600_000_000.0)
