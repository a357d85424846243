"""Business-day arithmetic for any date, without a calendar table.

Business days are Monday to Friday, excluding holidays, and are numbered consecutively. "Three business
days after d" is `business_day(business_day_number(d) + 3)`.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_MONDAY = date(1970, 1, 5)


def _weekday_holidays(holidays: Iterable[date]) -> list[date]:
    return sorted({day for day in holidays if day.weekday() < 5})


def business_day_number(day: str, holidays: Iterable[date]) -> Column:
    """Return the ordinal of the last business day on or before the date in column `day`."""
    weekdays = f"5 * floor(datediff({day}, DATE '{_EPOCH_MONDAY}') / 7) + if(weekday({day}) > 4, 4, weekday({day}))"
    return F.expr(
        weekdays
        + "".join(
            f" - int({day} >= DATE '{holiday}')"
            for holiday in _weekday_holidays(holidays)
        )
    )


def business_day(ordinal: str, holidays: Iterable[date]) -> Column:
    """Convert the business-day ordinal in column `ordinal` to a date."""
    post_holiday_ordinals = [
        5 * ((holiday - _EPOCH_MONDAY).days // 7) + holiday.weekday() - prior_holidays
        for prior_holidays, holiday in enumerate(_weekday_holidays(holidays))
    ]
    weekdays = ordinal + "".join(
        f" + int({ordinal} >= {threshold})" for threshold in post_holiday_ordinals
    )
    return F.expr(
        f"date_add(DATE '{_EPOCH_MONDAY}', int({weekdays} + 2 * floor(({weekdays}) / 5)))"
    )
