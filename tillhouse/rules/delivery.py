"""Expected dispatch dates and delivery windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.business_days import business_day, business_day_number
from tillhouse.functions.commercial_calendar import extra_transit_days
from tillhouse.functions.common import first_match
from tillhouse.operators.lookup import lookup
from tillhouse.rules.orders import with_destination
from tillhouse.settings import Settings
from tillhouse.sources.extract import Extract


def dispatch_dates(extract: Extract) -> DataFrame:
    """Return the dispatch date for each settled payment.

    Orders paid before the cutoff hour on a business day ship that day; all others ship the next business day.
    """
    settings = extract.settings
    payments = extract.distinct(
        "payment", "order_id", "paid_at", where="paid_at IS NOT NULL"
    )
    before_cutoff = (F.hour("paid_at") < settings.logistics.dispatch_before_hour).cast(
        "int"
    )
    return (
        payments.withColumn(
            "last_missed_day", F.date_sub(F.to_date("paid_at"), before_cutoff)
        )
        .withColumn(
            "next_number", business_day_number("last_missed_day", settings.holidays) + 1
        )
        .select(
            *payments.columns,
            business_day("next_number", settings.holidays).alias("dispatch_date"),
        )
    )


def transit_days(settings: Settings) -> dict[str, Column]:
    """Build the fewest_days and most_days expressions from channel_id, origin_province_id, province_id and city."""
    logistics = settings.logistics
    is_store_order = F.col("channel_id") == settings.store_channel
    cases = [
        (
            is_store_order & F.expr("origin_province_id = province_id"),
            logistics.store_to_own_province,
        ),
        (is_store_order, logistics.store_to_elsewhere),
        (F.col("city").isin(*logistics.near_cities), logistics.depot_to_near_city),
        (
            F.col("province_id") == logistics.depot_province,
            logistics.depot_to_own_province,
        ),
        (F.col("city").isin(*logistics.large_cities), logistics.depot_to_large_city),
    ]
    return {
        name: first_match(
            ((condition, days[bound]) for condition, days in cases),
            logistics.depot_to_elsewhere[bound],
        )
        for bound, name in enumerate(("fewest_days", "most_days"))
    }


def with_delivery_window(shipments: DataFrame, settings: Settings) -> DataFrame:
    """Add earliest_date and latest_date, derived from shipped_at, fewest_days, most_days and seasonal delays."""
    min_delay, max_delay = extra_transit_days(F.col("shipped_day"), settings.events)
    shipped_day_number = business_day_number("shipped_day", settings.holidays)
    with_day_numbers = shipments.withColumn(
        "shipped_day", F.to_date("shipped_at")
    ).withColumns(
        {
            "earliest": shipped_day_number + F.col("fewest_days") + min_delay,
            "latest": shipped_day_number + F.col("most_days") + max_delay,
        }
    )
    date_cols = (
        business_day(bound, settings.holidays).alias(f"{bound}_date")
        for bound in ("earliest", "latest")
    )
    return with_day_numbers.select(*shipments.columns, *date_cols)


def delivery_windows(extract: Extract, *columns: str) -> DataFrame:
    """Return shipment_id, `columns` and the delivery window of each dispatched shipment of an online or store order."""
    settings = extract.settings
    catalog = extract.delivered("store").select("store_id", "address_id")
    stores = lookup(catalog, extract.distinct("address", "province_id"), "address_id")
    origins = stores.selectExpr("store_id", "province_id AS origin_province_id")

    is_online_or_store = F.col("channel_id").isin(
        settings.online_channel, settings.store_channel
    )
    orders = extract.distinct(
        "sales_order",
        "channel_id",
        "store_id",
        "shipping_address_id",
        where=is_online_or_store,
    )
    orders = lookup(
        orders,
        origins,
        "store_id",
        profile=extract.delivered("sales_order"),
        catalog=catalog,
    )
    routes = with_destination(orders, extract, "city", "province_id").withColumns(
        transit_days(settings)
    )

    required_cols = dict.fromkeys(["order_id", "shipped_at", *columns])
    shipments = extract.distinct(
        "shipment", *required_cols, where="shipped_at IS NOT NULL"
    )
    routes = routes.select("order_id", "fewest_days", "most_days")
    shipments = lookup(
        shipments, routes, "order_id", "inner", profile=extract.delivered("shipment")
    )
    return with_delivery_window(shipments, settings).select(
        "shipment_id", *columns, "earliest_date", "latest_date"
    )
