"""Business KPIs computed from the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_to_date, date_key_to_month, month_start
from tillhouse.functions.measures import (
    channel_code,
    exact_ratio,
    net_promoter_score,
    score_counts,
    user_counts,
)
from tillhouse.operators.frames import full_outer_join_all
from tillhouse.schema import TOTAL
from tillhouse.warehouse.facts import sold_lines, sold_orders, count_sessions_by_visitor
from tillhouse.warehouse.star import Star

# All fact table columns read by the KPIs.
FACT_COLUMNS = {
    "fact_order": ("date_key", "province_key", "status", "total_amount"),
    "fact_order_item": ("date_key", "product_key", "order_status", "line_total"),
    "fact_web_session": ("date_key", "customer_key"),
    "fact_nps_response": ("date_key", "channel_key", "score"),
}


def total_sales(star: Star) -> DataFrame:
    """Return gross sales as a single row, with a null value if there are no sales."""
    return average_ticket(star).select("sales")


def average_ticket(star: Star) -> DataFrame:
    """Return one row with the order count, gross sales and average order value rounded to cents."""
    totals = sold_orders(star, "total_amount").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("sales")
    )
    return totals.withColumn(
        "avg_ticket", F.round(exact_ratio("sales", "orders"), 2).cast(TOTAL)
    )


def active_users(star: Star) -> DataFrame:
    """Return one row with the counts of identified customers and anonymous sessions, and their sum."""
    return count_sessions_by_visitor(star).agg(*user_counts())


def nps(star: Star) -> DataFrame:
    """Return one row with response, promoter and detractor counts and the Net Promoter Score to two decimals."""
    counts = star.read("fact_nps_response", "score").agg(*score_counts())
    return counts.withColumn("nps", net_promoter_score(places=2)).drop("passives")


def headline(star: Star) -> DataFrame:
    """Return the sales, active user and NPS metrics for the whole reporting period in one row."""
    return full_outer_join_all(average_ticket(star), active_users(star), nps(star))


def sales_daily(star: Star) -> DataFrame:
    daily = (
        sold_orders(star, "date_key", "total_amount")
        .groupBy("date_key")
        .agg(F.sum("total_amount").alias("sales"))
    )
    return daily.select(date_key_to_date().alias("day"), "sales")


def active_users_daily(star: Star) -> DataFrame:
    daily = (
        count_sessions_by_visitor(star, "date_key")
        .groupBy("date_key")
        .agg(*user_counts())
    )
    return daily.select(
        date_key_to_date().alias("day"), "identified", "anonymous", "active_users"
    )


def sales_by_province_key(star: Star) -> DataFrame:
    orders = sold_orders(star, "province_key", "total_amount")
    return orders.groupBy("province_key").agg(F.sum("total_amount").alias("sales"))


def sales_by_province(star: Star) -> DataFrame:
    """Return gross sales by province name, highest first. Orders without a province are excluded."""
    joined = sales_by_province_key(star).join(
        star.read("dim_province", "province_key", "name"), "province_key"
    )
    by_name = joined.groupBy(F.col("name").alias("province")).agg(
        F.sum("sales").cast(TOTAL).alias("sales")
    )
    return by_name.orderBy(F.desc_nulls_last("sales"), "province")


def product_sales_monthly(star: Star) -> DataFrame:
    """Return monthly sales per product, with columns month (first day of the month), product_id, product and sales."""
    lines = sold_lines(star, "date_key", "product_key", "line_total")
    sales = lines.groupBy(date_key_to_month().alias("month"), "product_key").agg(
        F.sum("line_total").alias("sales")
    )
    joined = sales.join(
        star.read("dim_product", "product_key", "product_id", "name"), "product_key"
    )
    return joined.select(
        month_start("month").alias("month"),
        "product_id",
        F.col("name").alias("product"),
        "sales",
    )


def with_monthly_sales_rank(product_sales: DataFrame) -> DataFrame:
    """Add sales_rank, the dense rank by sales within each month. Each partition has at most one row per product."""
    rank_window = Window.partitionBy("month").orderBy(F.desc_nulls_last("sales"))
    return product_sales.withColumn("sales_rank", F.dense_rank().over(rank_window))


def product_rank_monthly(star: Star) -> DataFrame:
    return with_monthly_sales_rank(product_sales_monthly(star))


def nps_daily_by_channel(star: Star) -> DataFrame:
    responses = star.read("fact_nps_response", "date_key", "channel_key", "score")
    return (
        responses.groupBy("date_key", "channel_key")
        .agg(*score_counts())
        .select(
            date_key_to_date().alias("day"),
            channel_code(star.settings).alias("channel"),
            "responses",
            "promoters",
            "detractors",
            net_promoter_score(places=2).alias("nps"),
        )
    )


REPORTS = {
    "kpi_headline": headline,
    "kpi_sales_daily": sales_daily,
    "kpi_active_users_daily": active_users_daily,
    "kpi_sales_by_province": sales_by_province,
    "kpi_product_rank_monthly": product_rank_monthly,
    "kpi_nps_daily_by_channel": nps_daily_by_channel,
}
