"""Sales analytics by campaign, traffic source, category, order value and basket."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import any_of, sum_or_zero
from tillhouse.functions.dates import (
    date_key_to_month,
    month_label,
    month_key,
    in_date_range,
)
from tillhouse.functions.measures import channel_name, is_sold, is_valid_order, ratio
from tillhouse.operators.frames import literal_rows, aggregate_with_subtotals
from tillhouse.operators.graphs import find_ancestors
from tillhouse.operators.intervals import with_max_covering_rank
from tillhouse.operators.lookup import lookup
from tillhouse.schema import TOTAL
from tillhouse.settings import DateRange, Settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.facts import sold_lines, sold_orders
from tillhouse.warehouse.marts import period_label
from tillhouse.warehouse.star import Star

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def campaign_performance(extract: Extract, baseline_days_before: int = 14) -> DataFrame:
    """Compare each dated campaign's orders, sales and discounts by channel with an earlier same-weekday baseline."""
    settings = extract.settings
    offset = timedelta(days=baseline_days_before)
    campaigns = _dated_campaigns(settings)
    windows = [
        (
            name,
            is_base,
            in_date_range(
                "order_date",
                period.first - offset * is_base,
                period.last - offset * is_base,
            ),
        )
        for name, period in campaigns
        for is_base in (False, True)
    ]
    order_filter = is_sold(settings) & any_of(in_window for _, _, in_window in windows)
    orders = extract.by_id(
        "sales_order", "channel_id", "order_date", "total_amount", where=order_filter
    )

    discounted_lines = extract.delivered("sales_order_item").filter(
        "discount_amount <> 0"
    )
    lines = discounted_lines.select("order_item_id", "order_id", "discount_amount")
    lines = lookup(
        lines, orders.select("order_id"), "order_id", "semi", copies=True
    ).distinct()
    discounts = lines.groupBy("order_id").agg(
        F.sum("discount_amount").alias("discount")
    )

    tags = [
        F.when(in_window, F.struct(F.lit(name), F.lit(is_base)))
        for name, is_base, in_window in windows
    ]
    tagged_orders = orders.join(discounts, "order_id", "left").select(
        "*",
        F.inline(
            F.array(*tags).cast("array<struct<campaign string, is_base boolean>>")
        ),
    )
    measures = {}
    for prefix, predicate in (("", "NOT is_base"), ("base_", "is_base")):
        measures[f"{prefix}orders"] = f"count_if({predicate})"
        measures[f"{prefix}sales"] = f"sum(total_amount) FILTER (WHERE {predicate})"
        measures[f"{prefix}discounts"] = (
            f"CAST(sum(discount) FILTER (WHERE {predicate}) AS {TOTAL})"
        )
    totals = (
        tagged_orders.filter("campaign IS NOT NULL")
        .groupBy("campaign", "channel_id")
        .agg(*(F.expr(f"{measure} AS {name}") for name, measure in measures.items()))
    )
    campaign_channels = literal_rows(
        extract.spark,
        (
            {"campaign": name, "channel_id": channel.id, "channel": channel.code}
            for name in dict(campaigns)
            for channel in settings.channels
        ),
        "campaign string, channel_id int, channel string",
    )
    zero_filled = campaign_channels.join(
        totals, ["campaign", "channel_id"], "left"
    ).fillna(0, list(measures))
    return zero_filled.select(
        "campaign",
        "channel",
        *measures,
        ratio("sales", "base_sales").alias("sales_lift"),
    )


def _dated_campaigns(settings: Settings) -> list[tuple[str, DateRange]]:
    return [
        (f"{event.name}_{window.first.year}", window)
        for event in settings.events
        for window in event.windows
        if event.campaign and isinstance(window, DateRange)
    ]


def sales_by_traffic_source(extract: Extract) -> DataFrame:
    """Return monthly online sales, attributing each order to the customer's last-started session open at order time."""
    is_online_sale = is_valid_order(extract.settings) & (
        F.col("channel_id") == extract.settings.online_channel
    )
    columns = ("order_id", "customer_id", "order_date", "total_amount")
    orders = extract.delivered("sales_order").filter(is_online_sale).select(*columns)
    attributed_orders = with_max_covering_rank(
        orders,
        extract.delivered("web_session"),
        key="customer_id",
        at="order_date",
        start="started_at",
        end="ended_at",
        rank=F.struct("started_at", "session_id", "source"),
        name="session",
    )
    grouped = attributed_orders.groupBy(
        month_key("order_date").alias("month"),
        F.col("session").isNotNull().alias("matched"),
        F.col("session.source").alias("source"),
    )
    totals = grouped.agg(
        F.count("*").alias("orders"), sum_or_zero("total_amount").alias("sales")
    )
    return totals.withColumn("month", month_label("month"))


def category_tree_sales(star: Star) -> DataFrame:
    """Return each category's root, depth, direct sales and sales rolled up over its subtree.

    A category whose parent is missing is a root. Root and depth are null if its ancestor chain contains a cycle.
    """
    categories = star.extract.delivered("product_category").select(
        "category_id", "parent_id"
    )
    lines = sold_lines(star, "product_key", "line_total")
    product_sales = lines.groupBy("product_key").agg(F.sum("line_total").alias("sales"))
    product_categories = star.extract.delivered("product").selectExpr(
        "product_id", "category_id AS node"
    )
    products = star.read("dim_product", "product_key", "product_id").join(
        product_categories, "product_id"
    )
    direct_sales = (
        product_sales.join(products, "product_key")
        .groupBy("node")
        .agg(F.sum("sales").alias("sales"))
    )

    paths = find_ancestors(categories, "category_id", "parent_id")
    subtree_totals = (
        paths.join(direct_sales, "node", "left")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(
            F.count("*").alias("categories"),
            sum_or_zero(F.expr("if(steps = 0, sales, NULL)"))
            .cast(TOTAL)
            .alias("own_sales"),
            sum_or_zero("sales").cast(TOTAL).alias("tree_sales"),
        )
    )
    roots = lookup(
        categories,
        categories.selectExpr("category_id AS parent_id"),
        "parent_id",
        "anti",
    )
    root_paths = lookup(
        paths, roots.selectExpr("category_id AS ancestor"), "ancestor", "semi"
    )
    hierarchy = root_paths.selectExpr(
        "node AS category_id", "ancestor AS root_id", "steps AS depth"
    )
    return hierarchy.join(subtree_totals, "category_id", "right")


def ticket_percentiles(star: Star, accuracy: int = 2_000) -> DataFrame:
    """Return the approximate median and upper percentiles of order value by month and channel, with all subtotals.

    Each percentile is an actual order total with a rank error of at most orders / `accuracy`. Only
    bounded-size sketches are shuffled, so no group is ever fully sorted or held in memory.
    """
    labels = star.settings.labels
    orders = sold_orders(star, "date_key", "channel_key", "total_amount").filter(
        "total_amount IS NOT NULL"
    )
    stats = aggregate_with_subtotals(
        orders.select(
            date_key_to_month().alias("month"),
            channel_name(star.settings).alias("channel"),
            "total_amount",
        ),
        {"month": None, "channel": labels.all_channels},
        [
            F.count("total_amount").alias("orders"),
            F.percentile_approx(
                "total_amount", list(PERCENTILES.values()), accuracy
            ).alias("values"),
        ],
    )
    percentile_cols = (
        F.col("values")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return stats.filter("orders > 0").select(
        period_label(labels).alias("period"), "channel", "orders", *percentile_cols
    )


def basket_affinity(star: Star, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` sold orders, with confidence and lift.

    Products are deduplicated per basket, so basket size is bounded by the catalog, not the order's line count.
    Identical baskets are counted before being exploded, and pairs are partially aggregated before the shuffle.
    """
    lines = sold_lines(star, "order_id", "product_key")
    order_products = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_key")).alias("products")
    )
    baskets = materialize(order_products.groupBy("products").count(), "baskets")
    (total_baskets,) = baskets.agg(sum_or_zero("count")).first()

    items = baskets.select("*", F.posexplode("products").alias("place", "key_a"))
    key_b = F.explode(
        F.slice("products", F.col("place") + 2, F.size("products"))
    ).alias("key_b")
    pairs = (
        items.select("key_a", key_b, "count")
        .groupBy("key_a", "key_b")
        .agg(F.sum("count").alias("baskets_both"))
    )
    item_counts = items.groupBy(F.col("key_a").alias("product_key")).agg(F.sum("count"))
    item_counts = item_counts.join(
        star.read("dim_product", "product_key", "product_id"), "product_key"
    )

    frequent = pairs.filter(F.col("baskets_both") >= min_baskets)
    for side in "ab":
        frequent = frequent.join(
            item_counts.toDF(f"key_{side}", f"baskets_{side}", f"product_{side}"),
            f"key_{side}",
        )
    return frequent.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        ratio("baskets_both", "baskets_a").alias("confidence_a_to_b"),
        ratio("baskets_both", "baskets_b").alias("confidence_b_to_a"),
        F.expr(
            f"double(baskets_both) * {total_baskets} / (double(baskets_a) * baskets_b) AS lift"
        ),
    )
