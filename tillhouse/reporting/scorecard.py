"""Monthly metrics computed directly from the source tables to cross-check the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_key
from tillhouse.functions.measures import (
    is_sold,
    net_promoter_score,
    ratio,
    score_counts,
    user_counts,
)
from tillhouse.operators.frames import full_outer_join_all
from tillhouse.operators.lookup import lookup
from tillhouse.sources.extract import Extract


def monthly_scorecard(extract: Extract) -> DataFrame:
    """Return one row per month with a sale or NPS score, ignoring the warehouse's period, channel and key rules.

    Missing metrics default to 0. The top product is based on sales grouped by name, with ties broken by ascending name.
    """

    def to_month(timestamp_col: str):
        return month_key(timestamp_col).alias("month")

    orders = extract.by_id(
        "sales_order",
        to_month("order_date"),
        "total_amount",
        where=is_sold(extract.settings),
    )
    sales = orders.groupBy("month").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("sales")
    )
    visitors = extract.counts("web_session", to_month("started_at"), "customer_id")
    users = (
        visitors.withColumn("is_known", F.col("customer_id").isNotNull())
        .groupBy("month")
        .agg(*user_counts())
    )
    scores = (
        extract.distinct("nps_response", to_month("responded_at"), "score")
        .groupBy("month")
        .agg(*score_counts())
    )

    monthly_metrics = full_outer_join_all(
        sales, users, scores, _top_products(extract, orders), on=["month"]
    )
    return (
        monthly_metrics.filter("month IS NOT NULL AND (orders > 0 OR responses > 0)")
        .select(
            month_label("month").alias("month"),
            "orders",
            (F.col("sales").cast("double") / 1e6).alias("sales_millions"),
            (ratio("sales", "orders") / 1e3).alias("ticket_thousands"),
            "identified",
            "anonymous",
            net_promoter_score().alias("nps"),
            F.coalesce("top_product", F.lit("-")).alias("top_product"),
        )
        .fillna(0)
    )


def _top_products(extract: Extract, orders: DataFrame) -> DataFrame:
    lines = extract.distinct(
        "sales_order_item",
        "order_id",
        "product_id",
        "line_total",
        where="line_total IS NOT NULL",
    )
    order_months = orders.select("order_id", "month")
    lines_with_month = lookup(
        lines,
        order_months,
        "order_id",
        "inner",
        profile=extract.delivered("sales_order_item"),
    )
    by_product = lines_with_month.groupBy("month", "product_id").agg(
        F.sum("line_total").alias("sales")
    )
    joined = by_product.join(
        extract.delivered("product").select("product_id", "name"), "product_id"
    )
    by_name = joined.groupBy("month", "name").agg(F.sum("sales").alias("sales"))
    return by_name.groupBy("month").agg(
        F.expr("min_by(name, struct(-sales, name)) AS top_product")
    )
