"""Enrich orders with data from related tables so that all order rules can be evaluated in a single pass.

A standalone check joins only the facets (groups of related columns) it needs. A full validation joins all facets
once, filters to the orders that violate at least one rule, and passes those orders to every check.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import any_of
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import has_duplicate_skew, lookup
from tillhouse.operators.partitioning import repartition_by_key
from tillhouse.quality.findings import Rule, violations
from tillhouse.rules.orders import store_addresses
from tillhouse.sources.extract import Extract

# Facets looked up by the foreign key `<facet>_id`. Each is a struct of the listed columns, or null if unmatched.
_LOOKUP_FACETS = {
    "store": ("store", "address_id"),
    "shipping_address": ("address", "created_at", "province_id"),
    "customer": ("customer_account", "created_at", "status"),
    "billing_address": ("address", "created_at"),
}
# Facets that aggregate a child table per order. With multiple payments or shipments, the lowest id sets the status.
_AGGREGATE_FACETS = {
    "sales_order_item": {
        "line_sum": "sum(coalesce(line_total, 0)) FILTER (WHERE order_item_id IS NOT NULL)"
    },
    "payment": {
        "several_payments": "min(payment_id) < max(payment_id)",
        "payment_status": "min_by(state, payment_id)",
    },
    "shipment": {
        "several_shipments": "min(shipment_id) < max(shipment_id)",
        "shipment_status": "min_by(state, shipment_id)",
    },
}


class OrderRules(NamedTuple):
    """Order validation rules and the `build_order_context` facets they require."""

    facets: Collection[str]
    rules: Sequence[Rule]

    def violations(
        self,
        extract: Extract,
        candidate_orders: DataFrame | None,
        *columns: Column | str,
    ) -> DataFrame:
        """Return the rule violations in the prefiltered `candidate_orders`, or in all orders if it is None."""
        return violations(
            (
                build_order_context(extract, self.facets)
                if candidate_orders is None
                else candidate_orders
            ),
            self.rules,
            *columns,
        )


def find_violating_orders(
    extract: Extract, rule_groups: Collection[OrderRules]
) -> DataFrame:
    """Return the orders that violate any rule, enriched with the facets of every rule group."""
    orders = build_order_context(
        extract, {facet for group in rule_groups for facet in group.facets}
    )
    return orders.filter(
        any_of(rule.broken for group in rule_groups for rule in group.rules)
    )


def build_order_context(extract: Extract, facets: Collection[str]) -> DataFrame:
    """Enrich orders with lookup or aggregate facets, `to_store` (shipped to any store's address) and `copies`.

    Requesting `copies` or an aggregate facet yields one row per order id. `copies` then counts the order's source
    rows, and is null for an id found only in child tables. Otherwise the result may contain duplicate orders.
    """
    raw_orders = extract.delivered("sales_order")
    orders = raw_orders.withColumn("copies", F.lit(1))
    if any(facet in facets for facet in _LOOKUP_FACETS) and has_duplicate_skew(
        raw_orders
    ):
        orders = _aggregate_per_order(orders, extract, ())
    for facet, (table, *columns) in _LOOKUP_FACETS.items():
        if facet in facets:
            lookup_df = extract.distinct(table, *columns)
            lookup_df = lookup_df.select(
                lookup_df[0].alias(f"{facet}_id"), F.struct(*columns).alias(facet)
            )
            orders = lookup(
                orders,
                lookup_df,
                f"{facet}_id",
                profile=raw_orders,
                row_id="order_id",
                sized=True,
            )
    if "to_store" in facets:
        stores = store_addresses(extract).selectExpr(
            "address_id AS shipping_address_id", "true AS to_store"
        )
        orders = lookup(
            orders, stores, "shipping_address_id", profile=raw_orders, row_id="order_id"
        )
    child_tables = [table for table in _AGGREGATE_FACETS if table in facets]
    return (
        _aggregate_per_order(orders, extract, child_tables)
        if child_tables or "copies" in facets
        else orders
    )


def _aggregate_per_order(
    orders: DataFrame, extract: Extract, child_tables: Sequence[str]
) -> DataFrame:
    """Reduce orders and their child rows to one row per order in a single aggregation that is robust to key skew."""

    def read_child_rows(table: str) -> DataFrame:
        if table == "sales_order_item":
            return extract.distinct(table, "order_id", "line_total")
        # Duplicates do not affect min or max, so no deduplication is needed.
        return extract.delivered(table).select(
            f"{table}_id", "order_id", F.col("status").alias("state")
        )

    order_aggs = [
        F.first(name, True).alias(name)
        for name in orders.columns
        if name not in ("order_id", "copies")
    ]
    child_aggs = [
        F.expr(sql).alias(name)
        for table in child_tables
        for name, sql in _AGGREGATE_FACETS[table].items()
    ]
    combined = union_by_name([orders, *map(read_child_rows, child_tables)]).filter(
        "order_id IS NOT NULL"
    )
    combined = repartition_by_key(
        combined,
        "order_id",
        [extract.delivered(table) for table in ("sales_order", *child_tables)],
    )
    return combined.groupBy("order_id").agg(
        F.sum("copies").alias("copies"), *order_aggs, *child_aggs
    )
