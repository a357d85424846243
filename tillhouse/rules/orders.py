"""Order enrichment based on store and address data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import is_true
from tillhouse.operators.lookup import lookup
from tillhouse.sources.extract import Extract


def store_addresses(extract: Extract) -> DataFrame:
    """Return the distinct non-null address_id values of the stores."""
    return (
        extract.delivered("store")
        .filter("address_id IS NOT NULL")
        .select("address_id")
        .distinct()
    )


def with_counter_sale(
    orders: DataFrame, extract: Extract, copies: bool = False
) -> DataFrame:
    """Add a non-null counter_sale flag that is true when an order's shipping address is its store's address."""
    stores = extract.delivered("store").selectExpr(
        "store_id", "address_id AS counter_address_id"
    )
    joined = lookup(
        orders,
        stores,
        "store_id",
        profile=extract.delivered("sales_order"),
        copies=copies,
    )
    is_counter_sale = is_true(F.expr("shipping_address_id = counter_address_id"))
    return joined.withColumn("counter_sale", is_counter_sale).drop("counter_address_id")


def with_destination(
    orders: DataFrame, extract: Extract, *columns: str, copies: bool = False
) -> DataFrame:
    """Add shipping address columns. Store addresses are hot keys because every counter sale references one."""
    addresses = extract.by_id("address", *columns).withColumnRenamed(
        "address_id", "shipping_address_id"
    )
    return lookup(
        orders,
        addresses,
        "shipping_address_id",
        profile=extract.delivered("sales_order"),
        copies=copies,
    )


def order_address_references(extract: Extract) -> DataFrame:
    """Return customer_id and address_id for each address an order bills or ships to, including duplicate orders."""
    address_id = F.explode(
        F.array_distinct(F.array("billing_address_id", "shipping_address_id"))
    )
    references = extract.delivered("sales_order").select(
        "customer_id", address_id.alias("address_id")
    )
    return references.filter("customer_id IS NOT NULL AND address_id IS NOT NULL")
