"""The nine reconciliation controls.

The source side deliberately applies none of the warehouse's load rules, so anything the load dropped or
modified, intentionally or not, is reported as a difference for review. The three row-level controls can share
their `pairings`; when run standalone, each compares only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import is_distinct_from, is_true
from tillhouse.functions.measures import (
    channel_code,
    exact_ratio,
    is_sold,
    net_promoter_score,
    score_counts,
    user_counts,
)
from tillhouse.operators.compare import compare_totals, compare_values
from tillhouse.operators.frames import full_outer_join_all, union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.reconciliation.pairing import (
    KEY_ORIGINS,
    ORDER_AMOUNTS,
    SOURCE_VALUES,
    Pairings,
    pair,
)
from tillhouse.reporting.kpis import (
    product_sales_monthly,
    with_monthly_sales_rank,
    sales_by_province_key,
)
from tillhouse.schema import FACTS, TOTAL
from tillhouse.session import run_concurrently
from tillhouse.settings import Labels
from tillhouse.sources.extract import Extract
from tillhouse.warehouse.facts import (
    FACT_SOURCES,
    sold_orders,
    count_sessions_by_visitor,
)
from tillhouse.warehouse.star import Star


def verdict(needs_review: Column, labels: Labels) -> Column:
    return F.when(needs_review, labels.review).otherwise(labels.ok).alias("verdict")


def missing_province(extract: Extract, star: Star) -> DataFrame:
    """Count the loaded orders per channel, in total and with a null province key."""
    channel_counts = (
        star.read("fact_order", "channel_key", "province_key")
        .groupBy("channel_key")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("province_key").isNull()).alias("without_province"),
        )
    )
    return channel_counts.select(
        channel_code(star.settings).alias("channel"), "orders", "without_province"
    )


def control_totals(extract: Extract, star: Star) -> DataFrame:
    """Compare total order, line and payment amounts between source and warehouse."""
    amount_columns = {
        "fact_order": "total_amount",
        "fact_order_item": "line_total",
        "fact_payment": "amount",
    }
    totals = union_by_name(
        _with_table_name(
            fact,
            compare_totals(
                extract.delivered(FACT_SOURCES[fact].table),
                star.read(fact, column),
                column,
            ),
        )
        for fact, column in amount_columns.items()
    )
    return totals.withColumn("difference", F.expr("wh_amount - src_amount").cast(TOTAL))


def key_coverage(
    extract: Extract, star: Star, pairings: Pairings | None = None
) -> DataFrame:
    """Count, per fact table, source rows missing from the warehouse and warehouse rows missing from the source."""
    counts_by_fact = _build_pairings(
        star, pairings or partial(pair, extract, star, keys=False, values=False), FACTS
    )
    return union_by_name(
        _with_table_name(fact, counts.select("missing_in_wh", "missing_in_src"))
        for fact, counts in counts_by_fact.items()
    )


def amount_identities(extract: Extract, star: Star) -> DataFrame:
    """Return one row counting loaded orders and lines with inconsistent totals, and order-to-line mismatches."""
    lines = star.read(
        "fact_order_item",
        "order_id",
        "quantity",
        "unit_price",
        "discount_amount",
        "line_total",
    )
    line_totals = lines.groupBy("order_id").agg(
        F.sum("line_total").alias("line_sum"),
        F.count_if(
            ~is_true(F.expr("line_total = quantity * unit_price - discount_amount"))
        ).alias("inconsistent"),
    )
    orders = star.read("fact_order", "order_id", *ORDER_AMOUNTS).select(
        "order_id",
        "subtotal",
        is_true(F.expr("total_amount = subtotal + tax_amount + shipping_fee")).alias(
            "adds_up"
        ),
    )
    return orders.join(line_totals, "order_id", "full").selectExpr(
        "count_if(NOT adds_up) AS inconsistent_orders",
        "coalesce(sum(inconsistent), 0) AS inconsistent_lines",
        "count_if(inconsistent IS NULL) AS orders_without_lines",
        "count_if(adds_up IS NOT NULL AND inconsistent IS NOT NULL AND NOT coalesce(subtotal = line_sum, false))"
        " AS orders_off_lines",
    )


def lost_keys(
    extract: Extract, star: Star, pairings: Pairings | None = None
) -> DataFrame:
    """Count, per fact table and foreign key, the loaded rows with a null key but a non-null source value."""
    counts_by_fact = _build_pairings(
        star, pairings or partial(pair, extract, star, values=False), KEY_ORIGINS
    )
    return union_by_name(
        _with_table_name(
            fact, counts.unpivot([], list(KEY_ORIGINS[fact]), "key_name", "lost")
        )
        for fact, counts in counts_by_fact.items()
    )


def kpis(extract: Extract, star: Star) -> DataFrame:
    """Reconcile orders, sales, average ticket, identified and anonymous users, and NPS. Only the ticket is rounded."""

    def compute_metrics(
        prefix: str, orders: DataFrame, users: DataFrame, responses: DataFrame
    ) -> list[DataFrame]:
        sales = orders.agg(
            F.count("*").alias("orders"), F.sum("total_amount").alias("sales")
        )
        scores = responses.agg(*score_counts()[1:], F.count("*").alias("responses"))
        metric_dfs = [
            sales.withColumn("avg_ticket", exact_ratio("sales", "orders")),
            users.agg(*user_counts()).drop("active_users"),
            scores.select(net_promoter_score().alias("nps")),
        ]
        return [
            df.toDF(*(f"{prefix}_{name}" for name in df.columns)) for df in metric_dfs
        ]

    source = compute_metrics(
        "src",
        extract.delivered("sales_order").filter(is_sold(extract.settings)),
        extract.delivered("web_session")
        .groupBy("customer_id", F.isnotnull("customer_id").alias("is_known"))
        .count(),
        extract.delivered("nps_response"),
    )
    warehouse = compute_metrics(
        "wh",
        sold_orders(star, "total_amount"),
        count_sessions_by_visitor(star),
        star.read("fact_nps_response", "score"),
    )

    def build_indicator_sql(name: str) -> str:
        expressions = {
            "src_value": f"src_{name}",
            "wh_value": f"wh_{name}",
            "difference": f"wh_{name} - src_{name}",
        }
        template = (
            "double(round({}, 2)) AS {}" if name == "avg_ticket" else "double({}) AS {}"
        )
        return f"struct('{name}' AS indicator, {', '.join(template.format(expr, alias) for alias, expr in expressions.items())})"

    indicators = map(
        build_indicator_sql,
        ("orders", "sales", "avg_ticket", "identified", "anonymous", "nps"),
    )
    return full_outer_join_all(*source, *warehouse).selectExpr(
        f"inline(array({', '.join(indicators)}))"
    )


def sales_by_province(extract: Extract, star: Star) -> DataFrame:
    """Compare source and warehouse sales per province id, including null, with a verdict for each."""
    orders = extract.delivered("sales_order").filter(is_sold(extract.settings))
    sales_by_address = orders.groupBy(F.expr("shipping_address_id AS address_id")).agg(
        F.sum("total_amount").alias("sales")
    )
    source = sales_by_address.join(
        extract.by_id("address", "province_id"), "address_id", "left"
    )

    sales_by_key = sales_by_province_key(star)
    warehouse = sales_by_key.join(
        star.read("dim_province", "province_key", "province_id"), "province_key", "left"
    )

    sides = {"src_sales": source, "wh_sales": warehouse}
    combined = union_by_name(
        df.select("province_id", F.col("sales").alias(side))
        for side, df in sides.items()
    )
    return (
        combined.groupBy("province_id")
        .agg(*(F.sum(side).cast(TOTAL).alias(side) for side in sides))
        .select(
            "*",
            _sales_difference(),
            verdict(is_distinct_from("src_sales", "wh_sales"), star.settings.labels),
        )
    )


def product_ranking(extract: Extract, star: Star) -> DataFrame:
    """Return only the (month, product) pairs whose sales or rank differ between source and warehouse."""
    lines = extract.delivered("sales_order_item")
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    orders = extract.by_id("sales_order", month, where=is_sold(extract.settings))
    order_product_sales = lines.groupBy("order_id", "product_id").agg(
        F.sum("line_total").alias("sales")
    )
    source = (
        lookup(order_product_sales, orders, "order_id", "inner", profile=lines)
        .groupBy("month", "product_id")
        .agg(F.sum("sales").cast(TOTAL).alias("sales"))
    )
    ranked = (
        with_monthly_sales_rank(sales).selectExpr(
            "month",
            "product_id",
            f"sales AS {side}_sales",
            f"sales_rank AS {side}_rank",
        )
        for side, sales in (("src", source), ("wh", product_sales_monthly(star)))
    )
    mismatch = is_distinct_from("src_sales", "wh_sales") | is_distinct_from(
        "src_rank", "wh_rank"
    )
    return (
        full_outer_join_all(*ranked, on=["month", "product_id"])
        .filter(mismatch)
        .select(
            "month",
            "product_id",
            "src_sales",
            "wh_sales",
            _sales_difference(),
            "src_rank",
            "wh_rank",
            verdict(mismatch, star.settings.labels),
        )
    )


def value_drift(
    extract: Extract, target: Star | Extract, pairings: Pairings | None = None
) -> DataFrame:
    """Count row-level amount, date and score mismatches against the fact tables or another copy of the extract."""
    if isinstance(target, Extract):
        return union_by_name(
            compare_values(
                _source_values(extract, target, fact),
                _source_values(target, extract, fact),
                FACTS[fact].id,
            )
            for fact in SOURCE_VALUES
        )
    counts_by_fact = _build_pairings(
        target, pairings or partial(pair, extract, target, keys=False), SOURCE_VALUES
    )
    return union_by_name(
        counts.unpivot("compared", list(SOURCE_VALUES[fact]), "control", "differences")
        for fact, counts in counts_by_fact.items()
    ).select("control", "compared", "differences")


def _source_values(extract: Extract, other: Extract, fact: str) -> DataFrame:
    value_columns = (
        F.expr(sql).alias(name) for name, sql in SOURCE_VALUES[fact].items()
    )
    return extract.by_id(FACT_SOURCES[fact].table, *value_columns, paired_with=other)


def _build_pairings(
    star: Star, pairings: Pairings, facts: Collection[str]
) -> dict[str, DataFrame]:
    return dict(zip(facts, run_concurrently(star.spark, pairings, facts)))


def _with_table_name(fact: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(fact).alias("table_name"), "*")


def _sales_difference() -> Column:
    return F.expr("wh_sales - src_sales").cast(TOTAL).alias("difference")
