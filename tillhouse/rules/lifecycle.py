"""Order lifecycle rules: numbering, point-in-time status, survey scheduling and dormant customers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import first_match
from tillhouse.functions.dates import interval_literal, timestamp_ntz_literal
from tillhouse.operators.numbering import nulls_last, with_row_numbers
from tillhouse.rules.orders import with_counter_sale
from tillhouse.sources.extract import Extract

NOT_CANCELLED = "status IS DISTINCT FROM 'CANCELLED'"
_EVENTS = ("paid", "shipped", "delivered", "failed", "cancelled", "refunded")


def order_numbers(extract: Extract) -> DataFrame:
    """Assign consecutive numbers to all orders, sorted by order_date (nulls last) and then order_id."""
    return with_row_numbers(
        extract.distinct("sales_order", "order_date"),
        [*nulls_last("order_date"), "order_id"],
        "order_number",
        extract.settings.first_order_number,
        profile=extract.delivered("sales_order"),
    )


def build_order_timelines(
    extract: Extract, *columns: str, where: Column | str | None = None
) -> DataFrame:
    """Return each order's `columns`, earliest paid_at, shipped_at and delivered_at, and whether it has a shipment."""
    payments = (
        extract.delivered("payment")
        .groupBy("order_id")
        .agg(F.min("paid_at").alias("paid_at"))
    )
    shipments = (
        extract.delivered("shipment")
        .groupBy("order_id")
        .agg(
            F.lit(True).alias("ships"),
            F.min("shipped_at").alias("shipped_at"),
            F.min("delivered_at").alias("delivered_at"),
        )
    )
    orders = extract.by_id("sales_order", *columns, where=where)
    return (
        orders.join(payments, "order_id", "left")
        .join(shipments, "order_id", "left")
        .fillna(False, ["ships"])
    )


def status_as_of(timelines: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the order, payment and shipment status of each order as of `cutoff`, ignoring later events.

    `timelines` must contain order_id, order_date, ships, and the timestamps paid_at, shipped_at, delivered_at,
    failed_at, cancelled_at and refunded_at, each null if the event never occurred.
    """
    as_of = timestamp_ntz_literal(cutoff)
    event_times = {
        f"{event}_at": F.when(F.col(f"{event}_at") <= as_of, F.col(f"{event}_at"))
        for event in _EVENTS
    }
    paid, shipped, delivered, failed, cancelled, refunded = (
        F.col(column).isNotNull() for column in event_times
    )
    cases = [
        (failed, "CANCELLED", "FAILED"),
        (~paid, "CREATED", "PENDING"),
        (cancelled, "CANCELLED", "REFUNDED"),
        (refunded, "REFUNDED", "REFUNDED"),
        (delivered | ~F.col("ships"), "FULFILLED", "PAID"),
    ]
    shipment_status = first_match(
        [(cancelled, "CANCELLED"), (delivered, "DELIVERED"), (shipped, "SHIPPED")],
        "READY",
    )
    return (
        timelines.filter(F.col("order_date") <= as_of)
        .withColumns(event_times)
        .select(
            "order_id",
            first_match(
                ((condition, status) for condition, status, _ in cases), "PAID"
            ).alias("order_status"),
            first_match(
                ((condition, status) for condition, _, status in cases), "PAID"
            ).alias("payment_status"),
            F.when(F.col("ships") & paid, shipment_status).alias("shipment_status"),
            "paid_at",
            "shipped_at",
            "delivered_at",
        )
    )


def survey_schedule(extract: Extract) -> DataFrame:
    """Return the survey send time for each paid, uncancelled order that was delivered or is a counter sale."""
    settings = extract.settings
    columns = (
        "customer_id",
        "channel_id",
        "order_date",
        "store_id",
        "shipping_address_id",
    )
    paid_orders = build_order_timelines(extract, *columns, where=NOT_CANCELLED).filter(
        "paid_at IS NOT NULL"
    )
    orders = with_counter_sale(paid_orders, extract)
    post_sale_date = F.date_add(
        F.to_date("order_date"), settings.survey_days_after_counter_sale
    )
    post_delivery_date = F.date_add(
        F.to_date("delivered_at"), settings.survey_days_after_delivery
    )
    survey_date = F.when(F.col("counter_sale"), post_sale_date).otherwise(
        post_delivery_date
    )
    survey_at = survey_date.cast("timestamp_ntz") + interval_literal(
        hours=settings.survey_hour
    )
    scheduled = orders.select(
        "order_id", "customer_id", "channel_id", survey_at.alias("survey_at")
    )
    return scheduled.filter("survey_at IS NOT NULL")


def dormant_customers(extract: Extract) -> DataFrame:
    """Return customers who have stopped ordering (lapsed) or have an old account with no orders (never_ordered)."""
    settings = extract.settings

    def is_older_than(timestamp_col: str, days: int) -> Column:
        return F.col(timestamp_col) < timestamp_ntz_literal(
            settings.cutoff - timedelta(days=days)
        )

    orders_by_customer = extract.delivered("sales_order").groupBy("customer_id")
    last_orders = orders_by_customer.agg(F.max("order_date").alias("last_order_at"))
    customers = extract.by_id("customer_account", "created_at").join(
        last_orders, "customer_id", "left"
    )
    reason = F.when(
        is_older_than("last_order_at", settings.lapsed_after_days), "lapsed"
    ).when(
        F.col("last_order_at").isNull()
        & is_older_than("created_at", settings.never_ordered_after_days),
        "never_ordered",
    )
    return customers.select(
        "customer_id", reason.alias("reason"), "last_order_at"
    ).filter("reason IS NOT NULL")
