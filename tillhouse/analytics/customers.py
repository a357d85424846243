"""Customer analytics: activity profiles, cohort retention and shared-address clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.common import sum_or_zero
from tillhouse.functions.dates import in_period, month_label, month_key
from tillhouse.functions.measures import (
    is_valid_order,
    is_valid_score,
    is_known_channel,
    ratio,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.rules.orders import order_address_references, store_addresses
from tillhouse.schema import TOTAL
from tillhouse.sources.extract import Extract


def activity_profile(extract: Extract) -> DataFrame:
    """Aggregate orders, sessions and NPS responses in the reporting period per customer, including inactive ones."""
    settings = extract.settings
    has_customer_id = F.col("customer_id").isNotNull()

    def group_by_customer(table: str, condition, *columns: str):
        return extract.distinct(
            table, "customer_id", *columns, where=has_customer_id & condition
        ).groupBy("customer_id")

    orders_df = group_by_customer(
        "sales_order",
        is_valid_order(settings),
        "channel_id",
        "order_date",
        "total_amount",
    ).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("channel_id") == settings.online_channel).alias(
            "online_orders"
        ),
        F.sum("total_amount").alias("sales"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )
    sessions_df = group_by_customer(
        "web_session", in_period("started_at", settings), "started_at"
    ).agg(F.count("*").alias("sessions"), F.max("started_at").alias("last_session_at"))
    is_valid_response = (
        is_known_channel(settings)
        & is_valid_score()
        & in_period("responded_at", settings)
    )
    responses_df = group_by_customer(
        "nps_response", is_valid_response, "responded_at", "score"
    ).agg(
        F.count("*").alias("responses"),
        F.expr("max_by(score, struct(responded_at, nps_id)) AS last_score"),
    )
    customers_df = extract.distinct("customer_account")
    for activity_df in (orders_df, sessions_df, responses_df):
        customers_df = customers_df.join(activity_df, "customer_id", "left")
    return customers_df.fillna(
        0, ["orders", "online_orders", "sales", "sessions", "responses"]
    )


def cohort_retention(extract: Extract) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first purchase month."""
    orders_df = extract.distinct(
        "sales_order",
        "customer_id",
        month_key("order_date").alias("month"),
        "total_amount",
        where=is_valid_order(extract.settings),
    )
    # Pre-aggregate to one row per customer and month to limit skew from high-volume customers.
    monthly_df = orders_df.groupBy("customer_id", "month").agg(
        F.sum("total_amount").alias("sales")
    )
    buyers_df = monthly_df.join(
        extract.distinct("customer_account"), "customer_id", "semi"
    )
    cohorts_df = buyers_df.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_totals_df = cohorts_df.groupBy("cohort", "month").agg(
        F.count("*").alias("customers"), sum_or_zero("sales").cast(TOTAL).alias("sales")
    )
    return cohort_totals_df.withColumn(
        "cohort_size", F.max("customers").over(Window.partitionBy("cohort"))
    ).select(
        month_label("cohort").alias("cohort"),
        F.expr(
            "int(12 * (month div 100 - cohort div 100) + month % 100 - cohort % 100) AS months_since"
        ),
        "customers",
        "cohort_size",
        ratio("customers", "cohort_size").alias("retention"),
        "sales",
    )


def address_clusters(extract: Extract) -> DataFrame:
    """Assign each customer with an order to a connected component based on shared non-store addresses.

    Customers are linked only to the lowest customer ID at each address, which avoids generating all pairwise edges.
    """
    address_refs_df = order_address_references(extract)
    non_store_df = lookup(
        address_refs_df, store_addresses(extract), "address_id", "anti", copies=True
    )
    id_bounds_df = non_store_df.groupBy("address_id").agg(
        F.min("customer_id").alias("first_user"),
        F.max("customer_id").alias("last_user"),
    )
    shared_df = id_bounds_df.filter("first_user < last_user").select(
        "address_id", "first_user"
    )
    edges_df = lookup(
        non_store_df, shared_df, "address_id", "inner", copies=True
    ).select("customer_id", "first_user")

    members_df = connected_components(edges_df).toDF("customer_id", "cluster_id")
    sizes_df = members_df.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots_df = sizes_df.withColumn("customer_id", F.col("cluster_id"))
    clustered_df = union_by_name(
        [lookup(members_df, sizes_df, "cluster_id", "inner"), roots_df]
    )
    customers_df = (
        extract.delivered("sales_order")
        .filter("customer_id IS NOT NULL")
        .select("customer_id")
        .distinct()
    )
    return customers_df.join(clustered_df, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
