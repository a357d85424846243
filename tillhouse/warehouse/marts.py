"""Builders for the six data marts.

Daily marts hold additive measures. Period marts hold non-additive measures (ratios and distinct counts),
so they include a precomputed row for every subtotal.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import collection_literal
from tillhouse.functions.dates import date_key_to_month, month_label
from tillhouse.functions.measures import (
    channel_name,
    net_promoter_score,
    ratio,
    score_counts,
    user_counts,
)
from tillhouse.operators.frames import union_by_name, aggregate_with_subtotals
from tillhouse.schema import MARTS
from tillhouse.settings import Labels
from tillhouse.warehouse.facts import (
    session_counts,
    sold_lines,
    sold_orders,
    count_sessions_by_visitor,
)

if TYPE_CHECKING:
    from tillhouse.warehouse.star import Star


def sales_daily(star: Star) -> DataFrame:
    """Aggregate order counts and sales (gross, excluding shipping, and also net of tax) by day, channel and province."""
    table = MARTS["mart_sales_daily"]
    orders = sold_orders(
        star, *table.key, "total_amount", "amount_with_tax_without_shipping", "subtotal"
    )
    return table.conform(
        orders.groupBy(*table.key).agg(
            F.count("*").alias("orders"),
            F.sum("total_amount").alias("sales_gross"),
            F.sum("amount_with_tax_without_shipping").alias("sales_ex_shipping"),
            F.sum("subtotal").alias("sales_net"),
        )
    )


def product_sales_daily(star: Star) -> DataFrame:
    """Aggregate units and line sales by day, product, channel and province."""
    table = MARTS["mart_product_sales_daily"]
    lines = sold_lines(star, *table.key, "quantity", "line_total")
    return lines.groupBy(*table.key).agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("sales")
    )


def sessions_by_source_daily(star: Star) -> DataFrame:
    return session_counts(star, "date_key", "source").withColumnRenamed(
        "count", "sessions"
    )


def ticket_periods(star: Star) -> DataFrame:
    """Compute average order value by month, channel and province name, using a cube over the small daily mart."""
    labels = star.settings.labels
    daily = star.read(
        "mart_sales_daily",
        "date_key",
        "channel_key",
        "province_key",
        "orders",
        "sales_gross",
    )
    enriched = daily.join(
        star.read("dim_province", "province_key", "name"), "province_key", "left"
    ).select(
        date_key_to_month().alias("month"),
        channel_name(star.settings).alias("channel"),
        F.col("name").alias("province"),
        "orders",
        "sales_gross",
    )
    aggregated = aggregate_with_subtotals(
        enriched,
        {
            "month": None,
            "channel": labels.all_channels,
            "province": labels.all_provinces,
        },
        [F.sum("orders").alias("orders"), F.sum("sales_gross").alias("sales")],
    )
    aggregated = aggregated.withColumns(
        {"period": period_label(labels), "avg_ticket": ratio("sales", "orders")}
    )
    return MARTS["mart_ticket_periods"].conform(aggregated)


def nps_periods(star: Star) -> DataFrame:
    """Compute the Net Promoter Score and its segment breakdown by month and channel."""
    labels = star.settings.labels
    segments = ("promoters", "passives", "detractors")
    responses = star.read("fact_nps_response", "date_key", "channel_key", "score")
    monthly = responses.groupBy(date_key_to_month().alias("month"), "channel_key").agg(
        *score_counts()
    )
    aggregated = aggregate_with_subtotals(
        monthly.withColumn("channel", channel_name(star.settings)),
        {"month": None, "channel": labels.all_channels},
        [
            F.expr(f"coalesce(sum({count_col}), 0) AS {count_col}")
            for count_col in ("responses", *segments)
        ],
    )
    pct_columns = {
        f"pct_{segment}": ratio(100 * F.col(segment), "responses")
        for segment in segments
    }
    with_nps = aggregated.withColumns(pct_columns | {"nps": net_promoter_score()})
    return MARTS["mart_nps_periods"].conform(
        with_nps.withColumns(_period_columns(labels))
    )


def users_periods(star: Star) -> DataFrame:
    """Count active users per month and overall. The total needs its own distinct count, as users recur across months."""
    monthly = count_sessions_by_visitor(star, date_key_to_month().alias("month"))
    exploded = monthly.withColumn("month", F.explode(F.array("month", F.lit(None))))
    per_period = exploded.groupBy("visitor", "is_known", "month").agg(
        F.sum("count").alias("count")
    )
    total_placeholder = star.spark.sql("SELECT int(NULL) AS month")
    aggregated = (
        union_by_name([per_period, total_placeholder])
        .groupBy("month")
        .agg(*user_counts())
    )
    return MARTS["mart_users_periods"].conform(
        aggregated.withColumns(_period_columns(star.settings.labels))
    )


def period_label(labels: Labels) -> Column:
    """Format `month` as yyyy-MM, using the all-periods label for total rows, where it is null."""
    return F.coalesce(month_label("month"), F.lit(labels.all_periods))


def _period_columns(labels: Labels) -> dict[str, Column]:
    return {
        "period": period_label(labels),
        "year": F.expr("month div 100"),
        "month_number": F.expr("month % 100"),
        "month_name": F.element_at(
            collection_literal(labels.months, "array<string>"), F.expr("month % 100")
        ),
    }


BUILDERS = {
    "mart_sales_daily": sales_daily,
    "mart_product_sales_daily": product_sales_daily,
    "mart_ticket_periods": ticket_periods,
    "mart_nps_periods": nps_periods,
    "mart_users_periods": users_periods,
    "mart_sessions_by_source_daily": sessions_by_source_daily,
}
