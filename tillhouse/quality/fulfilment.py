"""Consistency checks across orders, payments and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import (
    any_of,
    is_distinct_from,
    first_match,
    has_text,
    is_true,
)
from tillhouse.functions.dates import interval_literal
from tillhouse.functions.money import shipping_tariff
from tillhouse.operators.lookup import lookup
from tillhouse.quality.findings import Rule, violations
from tillhouse.quality.orders import OrderRules
from tillhouse.schema import SETTLED_PAYMENT_STATUSES
from tillhouse.settings import Settings
from tillhouse.sources.extract import Extract

# Valid (order, payment, shipment) status combinations. None means no shipment.
CONSISTENT_STATES = (
    ("CREATED", "PENDING", None),
    ("CANCELLED", "FAILED", None),
    ("CANCELLED", "REFUNDED", "CANCELLED"),
    ("PAID", "PAID", "READY"),
    ("PAID", "PAID", "SHIPPED"),
    ("FULFILLED", "PAID", "DELIVERED"),
    ("FULFILLED", "PAID", None),
    ("REFUNDED", "REFUNDED", "DELIVERED"),
    ("REFUNDED", "REFUNDED", None),
)


def channel_and_shipping(
    extract: Extract, flagged_df: DataFrame | None = None
) -> DataFrame:
    """Find orders whose store, shipping address or shipping fee is inconsistent with their channel."""
    return shipping_rules(extract.settings).violations(extract, flagged_df, "order_id")


def shipping_rules(settings: Settings) -> OrderRules:
    is_online = F.col("channel_id").eqNullSafe(settings.online_channel)
    is_counter_sale = is_true(F.expr("shipping_address_id = store.address_id"))
    has_fee = F.col("shipping_fee") != 0
    should_be_free = F.col("subtotal") >= F.lit(settings.pricing.free_shipping_from)
    fee_mismatch = F.col("shipping_fee") != shipping_tariff(
        "shipping_address.province_id", settings.pricing
    )
    rules = [
        Rule(
            "store_matches_channel",
            (F.col("copies") > 0) & (is_online == F.col("store_id").isNotNull()),
        ),
        Rule(
            "counter_sale",
            is_counter_sale & (has_fee | F.col("several_shipments").isNotNull()),
        ),
        Rule("online_not_to_store", is_online & F.col("to_store")),
        Rule(
            "shipping_fee", ~is_counter_sale & has_fee & (should_be_free | fee_mismatch)
        ),
    ]
    return OrderRules(["store", "to_store", "shipping_address", "shipment"], rules)


def order_states(extract: Extract, flagged_df: DataFrame | None = None) -> DataFrame:
    """Find orders with the wrong number of payments or shipments, or an invalid status combination.

    If an order has multiple payments or shipments, the one with the lowest id is used.
    """
    return state_rules(extract.settings).violations(extract, flagged_df, "order_id")


def state_rules(settings: Settings) -> OrderRules:
    has_payment = F.col("several_payments").isNotNull()
    has_shipment = F.col("several_shipments").isNotNull()
    is_consistent = any_of(
        F.expr(f"status = '{order_status}' AND payment_status = '{payment_status}'")
        & (
            ~has_shipment
            if shipment_status is None
            else F.col("shipment_status") == shipment_status
        )
        for order_status, payment_status, shipment_status in CONSISTENT_STATES
    )
    order_exists = F.col("copies") > 0
    is_online = F.col("channel_id") == settings.online_channel
    was_paid = F.col("status").isin("PAID", "FULFILLED", "REFUNDED")

    details = {"order_status": F.col("status")} | {
        name: F.col(name) for name in ("payment_status", "shipment_status")
    }
    null_details = dict.fromkeys(details, F.lit(None).cast("string"))
    rules = [
        Rule(
            "one_payment",
            order_exists & F.expr("coalesce(several_payments, true)"),
            **null_details,
        ),
        Rule("max_one_shipment", "several_shipments", **null_details),
        Rule("paid_online_ships", is_online & was_paid & ~has_shipment, **null_details),
        Rule(
            "state_combination",
            order_exists & has_payment & ~is_true(is_consistent),
            **details,
        ),
    ]
    return OrderRules(["payment", "shipment"], rules)


def payments(extract: Extract) -> DataFrame:
    """Find payments whose fields conflict with their status, or whose amount, method or time conflicts with the order."""
    settings = extract.settings
    raw_df = extract.delivered("payment")
    is_paid = F.col("paid_at").isNotNull()
    has_ref = has_text("transaction_ref")
    is_settled = is_true(F.col("status").isin(*SETTLED_PAYMENT_STATUSES))
    invalid_ref = F.when(
        is_paid, ~has_ref & is_distinct_from("method", F.lit("CASH"))
    ).otherwise(has_ref)
    payments_df = raw_df.select(
        "payment_id",
        "order_id",
        "method",
        "amount",
        "paid_at",
        ((is_paid != is_settled) | invalid_ref).alias("bad_fields"),
    )
    orders_df = extract.by_id("sales_order", "channel_id", "order_date", "total_amount")
    invalid_method = first_match(
        (
            F.col("channel_id") == channel.id,
            ~is_true(F.col("method").isin(*channel.payment_methods)),
        )
        for channel in settings.channels
    )
    is_late = F.col("paid_at") > F.col("order_date") + interval_literal(
        seconds=settings.store_payment_seconds
    )
    rules = [
        Rule("payment_fields", "bad_fields"),
        Rule("payment_amount", "amount <> total_amount"),
        Rule("payment_method", invalid_method),
        Rule("paid_after_order", "paid_at < order_date"),
        Rule(
            "store_payment_delay",
            (F.col("channel_id") == settings.store_channel) & is_late,
        ),
    ]
    return violations(
        lookup(payments_df, orders_df, "order_id", copies=True), rules, "payment_id"
    ).distinct()


def shipment_fields(extract: Extract) -> DataFrame:
    """Find shipments whose timestamps or tracking number conflict with the status, each other or the first payment."""
    is_shipped = F.col("shipped_at").isNotNull()
    is_delivered = F.col("delivered_at").isNotNull()
    invalid_timestamps = (
        F.when(F.col("status").isin("READY", "CANCELLED"), is_shipped | is_delivered)
        .when(F.col("status") == "SHIPPED", ~is_shipped | is_delivered)
        .when(F.col("status") == "DELIVERED", ~is_shipped | ~is_delivered)
    )
    df = extract.delivered("shipment").select(
        "shipment_id",
        "order_id",
        "shipped_at",
        is_true(invalid_timestamps).alias("bad_times"),
        (has_text("tracking_number") != is_shipped).alias("bad_tracking"),
        is_true(F.expr("delivered_at <= shipped_at")).alias("bad_sequence"),
    )
    paid_at = F.min_by("paid_at", "payment_id").alias("paid_at")
    df = lookup(
        df,
        extract.delivered("payment").groupBy("order_id").agg(paid_at),
        "order_id",
        copies=True,
    )
    df = df.withColumn("before_payment", is_true(F.expr("shipped_at < paid_at")))
    flags = ("bad_times", "bad_tracking", "before_payment", "bad_sequence")
    return (
        df.filter(" OR ".join(flags))
        .selectExpr("'shipment_fields' AS rule", "shipment_id", *flags)
        .distinct()
    )
