"""Promotion and order pricing rules."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import commercial_calendar as calendar
from tillhouse.functions.common import first_match, is_true, sum_or_zero
from tillhouse.functions.money import shipping_tariff, tax_on
from tillhouse.operators.lookup import lookup
from tillhouse.rules.orders import with_counter_sale, with_destination
from tillhouse.schema import MONEY, TOTAL
from tillhouse.settings import Settings
from tillhouse.sources.extract import Extract


def tag_commercial_calendar(
    df: DataFrame, date_col: str, settings: Settings
) -> DataFrame:
    """Add the commercial events for each row's date, with their discount, free shipping offer and carrier delay."""
    day, events = F.to_date(date_col), settings.events
    min_delay, max_delay = calendar.extra_transit_days(day, events)
    return df.withColumns(
        {
            "events": calendar.event_names(day, events),
            "promo_discount": F.coalesce(
                calendar.promo_discount(day, events), F.lit(0)
            ).cast("decimal(3,2)"),
            "campaign": calendar.is_campaign(day, events),
            "free_shipping": calendar.is_free_shipping(day, events),
            "extra_days_min": min_delay,
            "extra_days_max": max_delay,
        }
    )


def price_orders(extract: Extract) -> DataFrame:
    """Recompute each order's discount, subtotal, tax, shipping fee and total from its line items at list prices.

    For online orders, an active promotion overrides the recorded discounts. Shipping is free for orders that
    meet the free shipping threshold, counter sales and online orders placed during a free shipping offer;
    otherwise the destination province's tariff applies.
    """
    settings = extract.settings
    pricing = extract.settings.pricing
    rates = sorted(
        {event.discount for event in settings.events if event.discount is not None}
    )

    day = F.to_date("order_date")
    is_online = is_true(F.col("channel_id") == settings.online_channel)
    orders = extract.by_id(
        "sales_order",
        "store_id",
        "shipping_address_id",
        F.when(is_online, calendar.promo_discount(day, settings.events)).alias("rate"),
        (is_online & calendar.is_free_shipping(day, settings.events)).alias(
            "free_offer"
        ),
    )
    promo_cases = (
        (F.col("rate") == F.lit(rate), F.col(f"promo_{index}"))
        for index, rate in enumerate(rates)
    )
    priced_orders = (
        orders.join(_aggregate_order_lines(extract, rates), "order_id")
        .withColumn("discount", first_match(promo_cases, F.col("recorded")).cast(TOTAL))
        .select(
            *orders.drop("rate").columns,
            "discount",
            F.expr("gross - discount").cast(TOTAL).alias("subtotal"),
        )
    )
    enriched_orders = with_destination(
        with_counter_sale(priced_orders, extract), extract, "province_id"
    )
    ships_free = (
        F.col("free_offer")
        | F.col("counter_sale")
        | (F.col("subtotal") >= F.lit(pricing.free_shipping_from))
    )
    return enriched_orders.select(
        "order_id",
        "discount",
        "subtotal",
        tax_on("subtotal", pricing).cast(TOTAL).alias("tax_amount"),
        F.when(ships_free, 0)
        .otherwise(shipping_tariff("province_id", pricing))
        .cast(MONEY)
        .alias("shipping_fee"),
    ).withColumn(
        "total_amount", F.expr("subtotal + tax_amount + shipping_fee").cast(TOTAL)
    )


def _aggregate_order_lines(extract: Extract, rates: Sequence[Decimal]) -> DataFrame:
    """Aggregate line items per order into the gross amount, recorded discount and discount at each of `rates`.

    Discounts are rounded per line. The applicable rate depends on the order header, so precomputing the sum
    for every rate avoids joining individual line items to orders.
    """
    lines = extract.distinct(
        "sales_order_item", "order_id", "product_id", "quantity", "discount_amount"
    )
    prices = (
        extract.delivered("product")
        .filter("list_price IS NOT NULL")
        .select("product_id", "list_price")
    )
    priced_lines = lookup(
        lines,
        prices,
        "product_id",
        "inner",
        profile=extract.delivered("sales_order_item"),
    )
    gross = F.expr("quantity * list_price")
    promo_aggs = (
        F.sum(F.round(gross * F.lit(rate), 2)).alias(f"promo_{index}")
        for index, rate in enumerate(rates)
    )
    return (
        priced_lines.filter("quantity > 0")
        .groupBy("order_id")
        .agg(
            F.sum(gross).alias("gross"),
            sum_or_zero("discount_amount").alias("recorded"),
            *promo_aggs,
        )
    )
