"""Running daily totals. Each micro-batch merges its partial aggregates into a stored table with a few rows per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import in_period
from tillhouse.functions.measures import is_valid_order
from tillhouse.operators.lookup import lookup
from tillhouse.rules.orders import with_destination
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Commit, TableStore
from tillhouse.streaming.runner import Pace, deduplicate_stream, start

SALES_TABLE = "live_sales_daily"
USERS_TABLE = "live_active_users_daily"


def start_sales_daily(
    orders: DataFrame,
    static_extract: Extract,
    store: TableStore,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Maintain order counts, gross sales and net sales by day, channel and province from a stream of orders."""
    keys = ["day", "channel_id", "province_id"]
    provinces = static_extract.delivered("province").selectExpr(
        "province_id", "province_id AS known_province_id"
    )

    def update_sales_totals(batch: DataFrame, commit: Commit) -> None:
        with_province = with_destination(
            batch, static_extract.with_table("sales_order", batch), "province_id"
        )
        joined = lookup(with_province, provinces, "province_id")
        batch_totals = (
            joined.withColumn("province_id", F.col("known_province_id"))
            .groupBy(*keys)
            .agg(
                F.count("*").alias("orders"),
                F.sum("total_amount").alias("sales_gross"),
                F.sum("subtotal").alias("sales_net"),
            )
        )
        _add_to_totals(commit, SALES_TABLE, keys, batch_totals)

    valid_orders = orders.filter(is_valid_order(static_extract.settings)).select(
        "order_id",
        F.to_date("order_date").alias("day"),
        "channel_id",
        "shipping_address_id",
        "total_amount",
        "subtotal",
    )
    return start(
        deduplicate_stream(valid_orders),
        store,
        SALES_TABLE,
        update_sales_totals,
        trigger,
    )


def start_active_users_daily(
    sessions: DataFrame,
    static_extract: Extract,
    store: TableStore,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Maintain exact daily active user counts from a stream of web sessions.

    Distinct counts are not additive across batches, but first visits are. Each session with a customer therefore
    also emits a visit row with a null session id, and deduplication keeps only the customer's first visit per day.
    """
    customers = static_extract.distinct("customer_account").withColumn(
        "known", F.lit(True)
    )

    def update_user_counts(batch: DataFrame, commit: Commit) -> None:
        counts = (
            lookup(batch, customers, "customer_id")
            .groupBy("day")
            .agg(
                F.expr("count_if(session_id IS NULL AND known) AS identified"),
                F.expr(
                    "count_if(session_id IS NOT NULL AND known IS NULL) AS anonymous"
                ),
            )
        )
        _add_to_totals(
            commit,
            USERS_TABLE,
            ["day"],
            counts.withColumn("active_users", F.expr("identified + anonymous")),
        )

    sessions_and_visits = sessions.filter(
        in_period("started_at", static_extract.settings)
    ).selectExpr(
        "to_date(started_at) AS day",
        "customer_id",
        "explode(if(customer_id IS NULL, array(session_id), array(session_id, NULL))) AS session_id",
    )
    return start(
        deduplicate_stream(sessions_and_visits),
        store,
        USERS_TABLE,
        update_user_counts,
        trigger,
    )


def _add_to_totals(
    commit: Commit, name: str, keys: Sequence[str], totals: DataFrame
) -> None:
    if name in commit:
        sums = [
            F.sum(column).cast(dtype).alias(column)
            for column, dtype in totals.dtypes
            if column not in keys
        ]
        totals = totals.unionByName(commit.read(name)).groupBy(*keys).agg(*sums)
    commit.write(name, totals)
