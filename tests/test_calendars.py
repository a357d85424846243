from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.functions import commercial_calendar
from tillhouse.functions.business_days import business_day, business_day_number
from tillhouse.settings import (
    DEFAULTS,
    Channel,
    DateRange,
    CommercialEvent,
    AnnualDateRange,
    NthWeekday,
    Settings,
)
from tillhouse.warehouse.dimensions import build_calendar

DAY = "calendar_date"
# Covers a long weekend, a holiday on a Sunday and a duplicate entry.
CLUSTERED_HOLIDAYS = [date(1970, 1, day) for day in (1, 2, 4, 5, 5, 7)] + [
    date(1969, 12, 25)
]


@pytest.mark.parametrize(
    "first, holidays",
    [
        (date(2023, 12, 1), DEFAULTS.holidays),
        (date(1969, 1, 1), CLUSTERED_HOLIDAYS),
        (date(2051, 1, 1), ()),
    ],
)
def test_business_day_offsets_match_brute_force(spark, first, holidays):
    result_df = (
        build_calendar(spark, first, first + timedelta(days=800))
        .select(DAY, F.explode(F.lit([1, 2, 5, 10])).alias("ahead"))
        .withColumn("number", business_day_number(DAY, holidays) + F.col("ahead"))
        .select(DAY, "ahead", business_day("number", holidays))
    )
    for day, offset, actual in result_df.collect():
        following_days = (day + timedelta(days=n) for n in range(1, 40))
        assert (
            actual
            == [d for d in following_days if d.weekday() < 5 and d not in holidays][
                offset - 1
            ]
        )


def days_in_windows(spark, *windows):
    calendar_df = build_calendar(spark, date(2024, 1, 1), date(2024, 12, 31))
    event_days_df = calendar_df.filter(
        commercial_calendar.is_event_day(
            F.col(DAY), [CommercialEvent("event", windows)]
        )
    )
    return [f"{row.month}-{row.day}" for row in event_days_df.orderBy(DAY).collect()]


def test_event_windows_can_span_month_and_year_boundaries(spark):
    assert days_in_windows(spark, AnnualDateRange((12, 30), (1, 1))) == [
        "1-1",
        "12-30",
        "12-31",
    ]
    assert days_in_windows(spark, NthWeekday(3, "Sunday", month=6, days_before=1)) == [
        "6-15",
        "6-16",
    ]
    assert days_in_windows(
        spark, NthWeekday(1, "Wednesday", month=1, days_before=2)
    ) == ["1-1", "1-2", "1-3", "12-30", "12-31"]
    assert days_in_windows(spark, NthWeekday(5, "Monday")) == [
        "1-29",
        "4-29",
        "7-29",
        "9-30",
        "12-30",
    ]


def test_later_overlapping_event_takes_precedence(spark):
    day = date(2024, 5, 5)
    events = [
        CommercialEvent(
            "first",
            (DateRange(day, day),),
            discount=Decimal("0.3"),
            extra_transit_days=(4, 9),
        ),
        CommercialEvent("second", (DateRange(day, day),), discount=Decimal("0.1")),
    ]
    result_df = build_calendar(spark, day, day).select(
        commercial_calendar.event_names(F.col(DAY), events),
        commercial_calendar.promo_discount(F.col(DAY), events),
        *commercial_calendar.extra_transit_days(F.col(DAY), events),
    )
    assert tuple(result_df.first()) == ("first,second", Decimal("0.1"), 4, 9)


def test_settings_are_overridden_from_toml():
    settings = Settings.from_toml("""
        last_day = 2026-03-31
        holidays = [2026-01-01]
        channels = [{id = 9, code = "PHONE", name = "By phone", payment_methods = ["CARD"]}]
        [pricing]
        tax_rate = 0.105
        tariffs = {4 = 999.50}
        [labels]
        review = "CHECK"
        [[events]]
        name = "spring"
        discount = 0.05
        windows = [
            {first = 2026-03-01, last = 2026-03-02},
            {first = [9, 21], last = [9, 22]},
            {nth = 1, weekday = "Monday"},
        ]
        """)
    assert settings.cutoff.isoformat() == "2026-03-31T23:59:59"
    assert settings.holidays == (date(2026, 1, 1),)
    assert settings.channels_by_key == {1: Channel(9, "PHONE", "By phone", ("CARD",))}
    assert (settings.pricing.tax_rate, settings.pricing.tariffs) == (
        Decimal("0.105"),
        {4: Decimal("999.50")},
    )
    assert (settings.labels.review, settings.labels.ok) == ("CHECK", "OK")
    windows = (
        DateRange(date(2026, 3, 1), date(2026, 3, 2)),
        AnnualDateRange((9, 21), (9, 22)),
        NthWeekday(1, "Monday"),
    )
    assert settings.events == (
        CommercialEvent("spring", windows, discount=Decimal("0.05")),
    )


@pytest.mark.parametrize(
    "text",
    [
        "tax = 1",
        "[pricing]\nvat = 1",
        "last_day = 2001-01-01",
        'channels = [{id = 1, code = "A", name = "", payment_methods = []},'
        ' {id = 2, code = "A", name = "", payment_methods = []}]',
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)
