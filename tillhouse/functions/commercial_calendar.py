"""Match dates to commercial events and their discounts, free shipping and transit delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.common import any_of, first_match, is_true
from tillhouse.settings import (
    DateRange,
    DayWindow,
    CommercialEvent,
    AnnualDateRange,
    NthWeekday,
)


def _in_lead_up(day: Column, window: NthWeekday, month_start: Column) -> Column:
    target_date = F.next_day(
        F.date_add(month_start, 7 * (window.nth - 1) - 1), window.weekday
    )
    in_range = F.datediff(target_date, day).between(0, window.days_before)
    return (
        in_range
        if window.month is None
        else (F.month(month_start) == window.month) & in_range
    )


def _in_window(day: Column, window: DayWindow) -> Column:
    if isinstance(window, DateRange):
        return day.between(
            F.lit(window.first.isoformat()).cast("date"),
            F.lit(window.last.isoformat()).cast("date"),
        )
    if isinstance(window, AnnualDateRange):
        start, end = (
            100 * month + day_of_month
            for month, day_of_month in (window.first, window.last)
        )
        month_day = F.month(day) * 100 + F.dayofmonth(day)
        return (
            month_day.between(start, end)
            if start <= end
            else (month_day >= start) | (month_day <= end)
        )
    # The lead-up window may start in the month before the target date.
    month_starts = (
        F.trunc(F.date_add(day, offset), "month")
        for offset in sorted({0, window.days_before})
    )
    return any_of(_in_lead_up(day, window, month_start) for month_start in month_starts)


def is_event_day(day: Column, events: Sequence[CommercialEvent]) -> Column:
    """Return whether any of the events is active on `day`. Never null."""
    return is_true(
        any_of(_in_window(day, window) for event in events for window in event.windows)
    )


def event_names(day: Column, events: Sequence[CommercialEvent]) -> Column:
    return F.concat_ws(
        ",", *(F.when(is_event_day(day, [event]), event.name) for event in events)
    )


def promo_discount(day: Column, events: Sequence[CommercialEvent]) -> Column:
    """Return the discount on `day` as a fraction of the list price, or null if no promotion applies."""
    offers = [
        (is_event_day(day, [event]), event.discount)
        for event in reversed(events)
        if event.discount is not None
    ]
    return first_match(offers).cast("decimal(5,4)")


def is_campaign(day: Column, events: Sequence[CommercialEvent]) -> Column:
    return is_event_day(day, [event for event in events if event.campaign])


def is_free_shipping(day: Column, events: Sequence[CommercialEvent]) -> Column:
    return is_event_day(day, [event for event in events if event.free_shipping])


def extra_transit_days(
    day: Column, events: Sequence[CommercialEvent]
) -> tuple[Column, Column]:
    """Return the minimum and maximum carrier delay, in business days, for parcels dispatched on `day`."""
    delays = [
        (is_event_day(day, [e]), e.extra_transit_days)
        for e in reversed(events)
        if e.extra_transit_days
    ]
    min_days = first_match(((condition, bounds[0]) for condition, bounds in delays), 0)
    max_days = first_match(((condition, bounds[1]) for condition, bounds in delays), 0)
    return min_days, max_days
