"""Column expressions for dates, timestamps and calendar keys.

Source timestamps are wall-clock times. They are never converted to instants here, so results are
independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.common import to_column
from tillhouse.settings import Settings


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_literal(**duration: int) -> Column:
    """Build an interval literal from `timedelta` arguments, such as `interval_literal(hours=72)`."""
    return F.expr(f"INTERVAL {int(timedelta(**duration).total_seconds())} SECONDS")


def in_date_range(timestamp: Column | str, start: date, end: date) -> Column:
    """Return whether a timestamp is in the inclusive date range, using bounds that allow predicate pushdown."""
    timestamp = to_column(timestamp)
    return (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end + timedelta(days=1))
    )


def in_period(timestamp: Column | str, settings: Settings) -> Column:
    return in_date_range(timestamp, settings.first_day, settings.last_day)


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return (
        F.year(timestamp) * 10000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def calendar_key(timestamp: Column | str, settings: Settings) -> Column:
    """Return the date dimension key, or null if out of range. The calendar has no gaps, so no join is needed."""
    return date_key(F.when(in_period(timestamp, settings), F.to_date(timestamp)))


def in_date_keys(date_keys: Collection[int], key: str = "date_key") -> Column:
    """Return whether a date key is in `date_keys`, which must not be empty."""
    return F.expr(f"{key} IN ({', '.join(map(str, sorted(date_keys)))})")


def date_key_to_date(key: str = "date_key") -> Column:
    return F.expr(
        f"make_date(int({key} div 10000), int({key} div 100 % 100), {key} % 100)"
    )


def date_key_to_ordinal(key: str = "date_key") -> Column:
    """Convert a date key to a day ordinal, assuming 31-day months, so that adjacent dates get close values."""
    return F.expr(
        f"int(({key} div 10000 * 12 + {key} div 100 % 100) * 31 + {key} % 100)"
    )


def date_key_to_month(key: str = "date_key") -> Column:
    """Convert a date key to a yyyyMM integer, which is cheaper to group by than a string."""
    return F.expr(f"int({key} div 100)")


def month_label(month: str) -> Column:
    """Format a yyyyMM integer as a yyyy-MM string."""
    return F.expr(
        f"concat(lpad({month} div 100, 4, '0'), '-', lpad({month} % 100, 2, '0'))"
    )


def month_key(timestamp: Column | str) -> Column:
    """Return the month of a timestamp as a yyyyMM integer."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def month_start(month: str) -> Column:
    """Return the first day of a yyyyMM month."""
    return F.expr(f"make_date(int({month} div 100), {month} % 100, 1)")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock duration from `start` to `end` in microseconds."""
    return F.call_function(
        "div", to_column(end) - to_column(start), F.expr("INTERVAL '0.000001' SECOND")
    )


def time_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the wall-clock duration from `start` to `end` as a fractional number of `unit`, such as hours or days."""
    return micros_between(start, end) / (unit // timedelta(microseconds=1))


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since `datetime.min`, so that the result is never negative."""
    return micros_between(timestamp_ntz_literal(datetime.min), timestamp)
