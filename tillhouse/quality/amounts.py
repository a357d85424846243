"""Consistency checks for line item and order amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import exceeds_tolerance, tax_on
from tillhouse.operators.lookup import lookup
from tillhouse.operators.partitioning import repartition_by_key
from tillhouse.quality.findings import Rule, violations
from tillhouse.quality.orders import OrderRules
from tillhouse.schema import TOTAL
from tillhouse.settings import Settings
from tillhouse.sources.extract import Extract


def line_amounts(extract: Extract) -> DataFrame:
    """Find line items with an incorrect total or a list price mismatch, and duplicate products within an order.

    A duplicate product is reported once, under its lowest line id.
    """
    lines_df = extract.delivered("sales_order_item")
    priced_df = lookup(
        lines_df,
        extract.delivered("product").select("product_id", "list_price"),
        "product_id",
        copies=True,
    )
    expected_total = F.expr("quantity * unit_price - discount_amount")
    rules = [
        Rule(
            "line_total",
            exceeds_tolerance("line_total", expected_total, extract.settings.pricing),
        ),
        Rule("list_price", "unit_price <> list_price"),
    ]
    invalid_df = violations(
        priced_df, rules, "order_item_id", "order_id", "product_id"
    ).distinct()

    non_null_df = lines_df.filter("order_id IS NOT NULL AND product_id IS NOT NULL")
    grouped = repartition_by_key(non_null_df, "order_id", [lines_df]).groupBy(
        "order_id", "product_id"
    )
    id_ranges_df = grouped.agg(
        F.min("order_item_id").alias("order_item_id"),
        F.max("order_item_id").alias("last_id"),
    )
    duplicates_df = id_ranges_df.filter("order_item_id < last_id").withColumn(
        "rule", F.lit("one_line_per_product")
    )
    return invalid_df.unionByName(duplicates_df.drop("last_id"))


def order_amounts(extract: Extract, flagged_df: DataFrame | None = None) -> DataFrame:
    """Find orders with no line items, or whose subtotal, tax or total is off by more than the tolerance."""
    return order_amount_rules(extract.settings).violations(
        extract, flagged_df, "order_id"
    )


def order_amount_rules(settings: Settings) -> OrderRules:
    def build_tolerance_rule(name: str, actual_col: str, expected: Column) -> Rule:
        is_mismatch = exceeds_tolerance(actual_col, expected, settings.pricing)
        return Rule(
            name,
            is_mismatch,
            expected=expected.cast(TOTAL),
            actual=F.col(actual_col).cast(TOTAL),
        )

    null_amount = F.lit(None).cast(TOTAL)
    rules = [
        Rule(
            "order_has_lines",
            "copies > 0 AND line_sum IS NULL",
            expected=null_amount,
            actual=null_amount,
        ),
        build_tolerance_rule("subtotal", "subtotal", F.expr("coalesce(line_sum, 0)")),
        build_tolerance_rule("tax", "tax_amount", tax_on("subtotal", settings.pricing)),
        build_tolerance_rule(
            "order_total",
            "total_amount",
            F.expr("subtotal + tax_amount + shipping_fee"),
        ),
    ]
    return OrderRules(["sales_order_item"], rules)
