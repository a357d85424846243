"""Data quality checks on timestamp ranges and event ordering."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, timestamp_ntz_literal
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.intervals import find_uncovered_points
from tillhouse.operators.lookup import lookup
from tillhouse.quality.findings import Rule, violations
from tillhouse.quality.orders import OrderRules
from tillhouse.schema import SOURCES
from tillhouse.settings import Settings
from tillhouse.sources.extract import Extract

# These timestamps record past events, so they must not be later than the cutoff.
EVENT_TIME_COLUMNS = {
    "customer_account": ("created_at",),
    "address": ("created_at",),
    "sales_order": ("order_date",),
    "payment": ("paid_at",),
    "shipment": ("shipped_at", "delivered_at"),
    "web_session": ("started_at", "ended_at"),
    "nps_response": ("responded_at",),
}
_SUNDAY = 6


def time_bounds(
    extract: Extract, candidate_orders: DataFrame | None = None
) -> DataFrame:
    """Find events after the cutoff, orders outside the period or store hours, and sessions with negative duration."""
    extract = (
        extract
        if candidate_orders is None
        else extract.with_table("sales_order", candidate_orders)
    )
    return union_by_name(
        violations(
            extract.delivered(table), table_rules, F.lit(table).alias("table_name")
        )
        for table, table_rules in _time_rules(extract.settings).items()
    ).distinct()


def order_time_rules(settings: Settings) -> OrderRules:
    return OrderRules((), _time_rules(settings)["sales_order"])


def _time_rules(settings: Settings) -> dict[str, list[Rule]]:
    order_date = F.col("order_date")
    cutoff = timestamp_ntz_literal(settings.cutoff)
    is_holiday = date_key(order_date).isin(
        [int(day.strftime("%Y%m%d")) for day in settings.holidays]
    )
    is_store_closed = (
        (F.weekday(order_date) == _SUNDAY)
        | ~F.hour(order_date).between(*settings.store_hours)
        | is_holiday
    )

    rule_specs = [
        (table, "not_after_cutoff", column, F.col(column) > cutoff)
        for table, time_columns in EVENT_TIME_COLUMNS.items()
        for column in time_columns
    ]
    rule_specs += [
        (
            "sales_order",
            "order_in_period",
            "order_date",
            ~order_date.between(timestamp_ntz_literal(settings.first_day), cutoff),
        ),
        (
            "sales_order",
            "store_hours",
            "order_date",
            (F.col("channel_id") == settings.store_channel) & is_store_closed,
        ),
        (
            "web_session",
            "session_interval",
            "ended_at",
            F.expr("ended_at < started_at"),
        ),
    ]
    rules: dict[str, list[Rule]] = {}
    for table, rule_name, column, is_violation in rule_specs:
        details = {
            "column_name": F.lit(column),
            "row_id": F.col(SOURCES[table].id),
            "value": F.col(column),
        }
        rules.setdefault(table, []).append(Rule(rule_name, is_violation, **details))
    return rules


def created_before_use(
    extract: Extract, candidate_orders: DataFrame | None = None
) -> DataFrame:
    """Find orders and sessions that predate the creation of a customer or address they reference."""
    order_violations = early_order_rules(extract.settings).violations(
        extract, candidate_orders, F.col("order_id").alias("row_id")
    )
    raw_sessions = extract.delivered("web_session")
    customers = extract.by_id("customer_account", "created_at")
    sessions = raw_sessions.selectExpr(
        "session_id AS row_id", "started_at AS used_at", "customer_id"
    )
    joined = lookup(
        sessions,
        customers,
        "customer_id",
        "inner",
        profile=raw_sessions,
        copies=True,
        sized=True,
    )
    session_violations = joined.filter("used_at < created_at").selectExpr(
        "'session_after_signup' AS rule",
        "row_id",
        "'customer_id' AS column_name",
        "used_at",
        "created_at",
    )
    return union_by_name([order_violations, session_violations]).distinct()


def early_order_rules(settings: Settings) -> OrderRules:
    def build_rule(facet: str) -> Rule:
        name = "order_after_signup" if facet == "customer" else "address_before_order"
        used_at = F.col("order_date")
        created_at = F.col(f"{facet}.created_at")
        return Rule(
            name,
            used_at < created_at,
            column_name=F.lit(f"{facet}_id"),
            used_at=used_at,
            created_at=created_at,
        )

    facets = ("customer", "billing_address", "shipping_address")
    return OrderRules(facets, [build_rule(facet) for facet in facets])


def order_within_session(extract: Extract) -> DataFrame:
    """Find online orders that were not placed during any of the customer's web sessions."""
    online_orders = extract.delivered("sales_order").filter(
        F.col("channel_id") == extract.settings.online_channel
    )
    orders = online_orders.select("order_id", "customer_id", "order_date")
    unmatched_orders = find_uncovered_points(
        orders,
        extract.delivered("web_session"),
        "customer_id",
        "order_date",
        "started_at",
        "ended_at",
    )
    return unmatched_orders.selectExpr("'order_within_session' AS rule", "*")


def survey_after_fulfilment(extract: Extract) -> DataFrame:
    """Find non-anonymous NPS responses submitted before any survey was due for that customer and channel."""
    settings = extract.settings
    join_keys = ["customer_id", "channel_id"]
    deliveries = (
        extract.delivered("shipment")
        .groupBy("order_id")
        .agg(
            F.lit(True).alias("ships"),
            F.expr("min_by(delivered_at, shipment_id) AS delivered_at"),
        )
    )
    completed_orders = extract.by_id(
        "sales_order",
        *join_keys,
        "order_date",
        where="status IN ('FULFILLED', 'REFUNDED')",
    )
    due_after_delivery = F.date_add(
        F.to_date("delivered_at"), settings.survey_days_after_delivery
    )
    due_after_sale = F.date_add(
        F.to_date("order_date"), settings.survey_days_after_counter_sale
    )
    due_date = F.when(F.col("ships"), due_after_delivery).otherwise(due_after_sale)
    earliest_due = (
        completed_orders.join(deliveries, "order_id", "left")
        .groupBy(*join_keys)
        .agg(F.min(due_date).alias("earliest_due"))
    )

    responses = extract.delivered("nps_response").filter(
        "customer_id IS NOT NULL AND responded_at IS NOT NULL"
    )
    joined = lookup(
        responses.select("nps_id", *join_keys, "responded_at"),
        earliest_due,
        join_keys,
        copies=True,
    )
    early_responses = joined.filter(
        "earliest_due IS NULL OR earliest_due > to_date(responded_at)"
    )
    return early_responses.selectExpr(
        "'survey_after_fulfilment' AS rule", "nps_id", "earliest_due"
    ).distinct()


def inactive_customers(
    extract: Extract, candidate_orders: DataFrame | None = None
) -> DataFrame:
    """Find customers marked inactive despite having an order more recent than the inactivity threshold."""
    orders = inactive_buyer_rules(extract.settings).violations(
        extract, candidate_orders, "customer_id", "order_date"
    )
    return orders.groupBy("rule", "customer_id").agg(
        F.max("order_date").alias("last_order_at")
    )


def inactive_buyer_rules(settings: Settings) -> OrderRules:
    is_recent = F.col("order_date") > timestamp_ntz_literal(
        settings.cutoff - timedelta(days=settings.inactive_after_days)
    )
    return OrderRules(
        ["customer"],
        [Rule("inactive_customers", is_recent & (F.col("customer.status") == "I"))],
    )
