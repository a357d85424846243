"""Order analytics: order-to-cash, daily backlog and carrier service levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_key
from tillhouse.functions.measures import is_loadable_order, ratio
from tillhouse.operators.levels import sum_spans_by_day
from tillhouse.rules.delivery import delivery_windows
from tillhouse.rules.lifecycle import NOT_CANCELLED, build_order_timelines
from tillhouse.schema import TOTAL
from tillhouse.sources.extract import Extract


def order_to_cash(extract: Extract) -> DataFrame:
    """Summarize line items, payments and shipments for each order in the reporting period.

    All three are aggregated to one row per order before joining, so join fan-out cannot inflate the amounts.
    """
    line_items_df = (
        extract.distinct("sales_order_item", "order_id", "line_total")
        .groupBy("order_id")
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("line_sales"))
    )
    settled_amount = F.expr("if(status = 'PAID', amount, NULL) AS settled")
    payments_df = (
        extract.distinct("payment", "order_id", settled_amount, "paid_at")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum("settled").alias("paid"),
            F.min("paid_at").alias("first_paid_at"),
        )
    )
    shipments_df = (
        extract.distinct("shipment", "order_id", "shipped_at", "delivered_at")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("shipments"),
            F.min("shipped_at").alias("first_shipped_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )
    orders_df = extract.by_id(
        "sales_order", "total_amount", where=is_loadable_order(extract.settings)
    )
    for per_order_df in (line_items_df, payments_df, shipments_df):
        orders_df = orders_df.join(per_order_df, "order_id", "left")
    return orders_df.selectExpr(
        "order_id",
        "total_amount",
        "coalesce(lines, 0) AS lines",
        "coalesce(line_sales, 0) AS line_sales",
        "coalesce(payments, 0) AS payments",
        "coalesce(paid, 0) AS paid_amount",
        f"CAST(total_amount - coalesce(paid, 0) AS {TOTAL}) AS balance",
        "coalesce(shipments, 0) AS shipments",
        "first_paid_at",
        "first_shipped_at",
        "last_delivered_at",
    )


def backlog_daily(extract: Extract) -> DataFrame:
    """Return end-of-day counts of orders awaiting dispatch and in transit, with their combined value."""
    orders_df = build_order_timelines(
        extract, "total_amount", where=NOT_CANCELLED
    ).filter("ships")
    spans_df = orders_df.selectExpr(
        "total_amount AS open_amount",
        """inline(array(
            struct(to_date(paid_at) AS since, to_date(least(shipped_at, delivered_at)) AS until,
                   1 AS awaiting_dispatch, 0 AS in_transit),
            struct(to_date(shipped_at) AS since, to_date(delivered_at) AS until,
                   0 AS awaiting_dispatch, 1 AS in_transit)))""",
    )
    measures = ("awaiting_dispatch", "in_transit", "open_amount")
    daily_df = sum_spans_by_day(
        spans_df, measures, extract.settings.first_day, extract.settings.last_day
    )
    return daily_df.withColumn("open_amount", F.col("open_amount").cast(TOTAL))


def carrier_service_levels(extract: Extract) -> DataFrame:
    """Measure delivery performance against the promised window by carrier and dispatch month.

    `kept_pct` excludes shipments that are still in transit and not yet due at the end of the reporting period.
    """
    shipments_df = delivery_windows(extract, "carrier", "shipped_at", "delivered_at")
    is_due = f"latest_date <= DATE '{extract.settings.last_day}'"
    conditions = {
        "early": "to_date(delivered_at) < earliest_date",
        "on_time": "to_date(delivered_at) BETWEEN earliest_date AND latest_date",
        "late": "to_date(delivered_at) > latest_date",
        "overdue": f"delivered_at IS NULL AND {is_due}",
        "in_transit": f"delivered_at IS NULL AND NOT {is_due}",
    }
    counts_df = shipments_df.groupBy(
        "carrier", month_key("shipped_at").alias("month")
    ).agg(
        F.count("*").alias("shipments"),
        *(F.expr(f"count_if({expr}) AS {name}") for name, expr in conditions.items()),
    )
    sla_met_pct = ratio(
        F.expr("100 * (early + on_time)"), F.expr("shipments - in_transit")
    )
    return counts_df.withColumns(
        {"month": month_label("month"), "kept_pct": sla_met_pct}
    )
