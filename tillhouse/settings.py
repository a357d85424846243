"""Business settings that a retailer can configure without changing the job code."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date, datetime, time
from decimal import Decimal
from typing import Any


@dataclass(frozen=True)
class Channel:
    """A sales channel and the payment methods it accepts."""

    id: int
    code: str
    name: str
    payment_methods: tuple[str, ...]


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date


@dataclass(frozen=True)
class AnnualDateRange:
    """An inclusive range between two (month, day) pairs that recurs every year."""

    first: tuple[int, int]
    last: tuple[int, int]


@dataclass(frozen=True)
class NthWeekday:
    """The nth occurrence of a weekday in `month` (every month if None), plus up to 27 preceding days."""

    nth: int
    weekday: str
    month: int | None = None
    days_before: int = 0


DayWindow = DateRange | AnnualDateRange | NthWeekday


@dataclass(frozen=True)
class CommercialEvent:
    """An event in the commercial calendar. When events overlap, the later entry takes precedence."""

    name: str
    windows: tuple[DayWindow, ...]
    discount: Decimal | None = None
    campaign: bool = False
    free_shipping: bool = False
    extra_transit_days: tuple[int, int] | None = None


# The retailer's campaigns, gift seasons, newsletter days and known carrier delays.
COMMERCIAL_EVENTS = (
    CommercialEvent(
        "hot_sale",
        (
            DateRange(date(2024, 5, 13), date(2024, 5, 15)),
            DateRange(date(2025, 5, 12), date(2025, 5, 14)),
        ),
        discount=Decimal("0.20"),
        campaign=True,
        free_shipping=True,
        extra_transit_days=(1, 2),
    ),
    CommercialEvent(
        "cyber_monday",
        (DateRange(date(2024, 11, 4), date(2024, 11, 6)),),
        discount=Decimal("0.15"),
        campaign=True,
        free_shipping=True,
        extra_transit_days=(1, 2),
    ),
    CommercialEvent(
        "black_friday",
        (DateRange(date(2024, 11, 29), date(2024, 12, 1)),),
        discount=Decimal("0.15"),
        campaign=True,
    ),
    CommercialEvent("fathers_day", (NthWeekday(3, "Sunday", month=6, days_before=10),)),
    CommercialEvent(
        "mothers_day", (NthWeekday(3, "Sunday", month=10, days_before=10),)
    ),
    CommercialEvent(
        "childrens_day", (NthWeekday(3, "Sunday", month=8, days_before=7),)
    ),
    CommercialEvent("back_to_school", (AnnualDateRange((2, 15), (3, 10)),)),
    CommercialEvent(
        "festive", (AnnualDateRange((12, 10), (12, 24)),), extra_transit_days=(1, 2)
    ),
    CommercialEvent("year_end", (AnnualDateRange((12, 26), (12, 31)),)),
    CommercialEvent("newsletter", (NthWeekday(2, "Tuesday"), NthWeekday(4, "Tuesday"))),
    CommercialEvent(
        "carrier_delay",
        (DateRange(date(2024, 7, 1), date(2024, 8, 31)),),
        extra_transit_days=(2, 5),
    ),
)


@dataclass(frozen=True)
class Labels:
    """Localized display labels for marts and reports."""

    all_periods: str = "Todo el período"
    all_channels: str = "Todos los canales"
    all_provinces: str = "Todas las provincias"
    no_province: str = "Sin provincia"
    no_province_item: str = "sin-provincia"
    unknown_product: str = "Producto desconocido"
    detractors: str = "Detractores"
    passives: str = "Pasivos"
    promoters: str = "Promotores"
    ok: str = "OK"
    review: str = "REVISAR"
    months: tuple[str, ...] = (
        "enero",
        "febrero",
        "marzo",
        "abril",
        "mayo",
        "junio",
        "julio",
        "agosto",
        "septiembre",
        "octubre",
        "noviembre",
        "diciembre",
    )


@dataclass(frozen=True)
class Pricing:
    """Tax rate, shipping tariffs by destination province, and the rounding tolerance for audits."""

    tax_rate: Decimal = Decimal("0.21")
    free_shipping_from: Decimal = Decimal(45000)
    tariffs: Mapping[int, Decimal] = field(
        default_factory=lambda: {1: Decimal(1200), 2: Decimal(1500), 3: Decimal(1500)}
    )
    default_tariff: Decimal = Decimal(1800)
    tolerance: Decimal = Decimal("0.01")


@dataclass(frozen=True)
class Logistics:
    """The daily dispatch cutoff and the transit time for each route, as (min, max) business days."""

    dispatch_before_hour: int = 13
    depot_province: int = 1
    near_cities: tuple[str, ...] = ("Velmurra", "Tarquilo", "Ondaresa")
    large_cities: tuple[str, ...] = (
        "Brandovia",
        "Quelmira",
        "Sorvanto",
        "Halduvia",
        "Mirtazo",
    )
    store_to_own_province: tuple[int, int] = (1, 2)
    store_to_elsewhere: tuple[int, int] = (2, 4)
    depot_to_near_city: tuple[int, int] = (1, 2)
    depot_to_own_province: tuple[int, int] = (2, 3)
    depot_to_large_city: tuple[int, int] = (2, 4)
    depot_to_elsewhere: tuple[int, int] = (3, 5)


@dataclass(frozen=True)
class Settings:
    """The reporting period and the business rules shared by all jobs."""

    first_day: date = date(2024, 1, 1)
    last_day: date = date(2025, 9, 30)
    channels: tuple[Channel, ...] = (
        Channel(1, "ONLINE", "ONLINE", ("CARD", "GATEWAY")),
        Channel(2, "OFFLINE", "OFFLINE", ("CASH", "CARD", "TRANSFER")),
    )
    online_channel: int = 1
    store_channel: int = 2
    sold_statuses: tuple[str, ...] = ("PAID", "FULFILLED")
    # Days when stores are closed and carriers do not operate.
    holidays: tuple[date, ...] = (
        date(2024, 1, 1),
        date(2024, 5, 1),
        date(2024, 12, 25),
        date(2025, 1, 1),
        date(2025, 5, 1),
        date(2025, 12, 25),
    )
    store_hours: tuple[int, int] = (10, 20)
    store_payment_seconds: int = 300
    settlement_hours: int = 72
    first_order_number: int = 1_000_000_000
    last_store_address_id: int = 1000
    survey_hour: int = 10
    survey_days_after_delivery: int = 7
    survey_days_after_counter_sale: int = 1
    inactive_after_days: int = 90
    lapsed_after_days: int = 120
    never_ordered_after_days: int = 180
    events: tuple[CommercialEvent, ...] = COMMERCIAL_EVENTS
    pricing: Pricing = field(default_factory=Pricing)
    logistics: Logistics = Logistics()
    labels: Labels = Labels()
    # Partitioning by month and sorting by day lets queries and merges on a few days skip most of a large fact table.
    store_facts_by_month: bool = True

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError("the reporting period ends before it starts")
        for attribute in ("id", "code"):
            values = [getattr(channel, attribute) for channel in self.channels]
            if not values or len(set(values)) != len(values):
                raise ValueError(f"channels must exist and differ in their {attribute}")

    @property
    def cutoff(self) -> datetime:
        """The extract's snapshot timestamp: the last second of the reporting period."""
        return datetime.combine(self.last_day, time(23, 59, 59))

    @property
    def channels_by_key(self) -> dict[int, Channel]:
        """Channels indexed by surrogate key, assigned 1..n in id order."""
        return dict(
            enumerate(sorted(self.channels, key=lambda channel: channel.id), start=1)
        )

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Load settings from a TOML document that overrides the defaults. Keys and sections must match field names."""
        return _apply_overrides(cls(), tomllib.loads(text, parse_float=Decimal))


def _apply_overrides(defaults: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = overrides.keys() - {setting.name for setting in fields(defaults)}
    if unknown_keys:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
    return replace(
        defaults,
        **{
            name: _parse_setting(defaults, name, value)
            for name, value in overrides.items()
        },
    )


def _parse_setting(defaults: Any, name: str, value: Any) -> Any:
    if name == "channels":
        return tuple(Channel(**_lists_to_tuples(entry)) for entry in value)
    if name == "events":
        return tuple(
            _apply_overrides(CommercialEvent(entry["name"], ()), entry)
            for entry in value
        )
    if name == "windows":
        return tuple(_parse_day_window(_lists_to_tuples(entry)) for entry in value)
    if name == "tariffs":
        return {int(province): Decimal(fee) for province, fee in value.items()}
    if isinstance(value, dict):
        return _apply_overrides(getattr(defaults, name), value)
    return tuple(value) if isinstance(value, list) else value


def _lists_to_tuples(entry: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in entry.items()
    }


def _parse_day_window(entry: Mapping[str, Any]) -> DayWindow:
    if "weekday" in entry:
        return NthWeekday(**entry)
    return (
        DateRange(**entry)
        if isinstance(entry["first"], date)
        else AnnualDateRange(**entry)
    )


DEFAULTS = Settings()
