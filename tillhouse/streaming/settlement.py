"""Match an order stream with a payment stream, where either side may arrive first and with unbounded delay.

A stream-stream join would have to keep both histories in state, with all payments for an order in one
task. This module uses the stored tables as state instead. Both are partitioned by time, and a payment can
only settle an order placed shortly before it, so a micro-batch reads only the partitions it can affect. It
recomputes only the orders it references, and rewrites only the partitions in which an outcome changes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import interval_literal
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.schema import SETTLED_PAYMENT_STATUSES
from tillhouse.sources.scratch import staged
from tillhouse.sources.store import Commit, TableStore
from tillhouse.streaming.runner import Pace, start

OUTCOMES_TABLE = "order_settlement"
PAYMENTS_TABLE = "settled_payment"
DAYS_PER_PARTITION = 7
_ORDER_COLUMNS = ("order_id", "order_date", "total_amount")
_PAYMENT_COLUMNS = ("payment_id", "order_id", "paid_at", "amount")


def compute_settlements(
    orders: DataFrame, payments: DataFrame, payment_window: timedelta
) -> DataFrame:
    """Return each order with its outcome and the totals of the payments made within `payment_window` after it.

    The outcome is unpaid, settled (payments sum exactly to the order total) or amount_differs.
    Both inputs may contain duplicates.
    """
    orders = orders.dropDuplicates(["order_id"])
    order_payments = lookup(
        payments,
        orders.select("order_id", "order_date"),
        "order_id",
        "inner",
        copies=True,
    )
    deadline = F.col("order_date") + interval_literal(
        seconds=payment_window.total_seconds()
    )
    payment_totals = (
        order_payments.filter(F.col("paid_at").between(F.col("order_date"), deadline))
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").alias("paid_amount"),
            F.min("paid_at").alias("first_paid_at"),
        )
    )
    outcome = (
        F.when(F.col("payments") == 0, "unpaid")
        .when(F.col("paid_amount") == F.col("total_amount"), "settled")
        .otherwise("amount_differs")
    )
    joined = orders.join(payment_totals, "order_id", "left").fillna(
        0, ["payments", "paid_amount"]
    )
    return joined.withColumn("outcome", outcome)


def start_settlement(
    orders: DataFrame,
    payments: DataFrame,
    payment_window: timedelta,
    store: TableStore,
    trigger: Pace = Pace(),
    days_per_part: int = DAYS_PER_PARTITION,
) -> StreamingQuery:
    """Start the streaming query that maintains the order_settlement table.

    Choose `days_per_part` so that rewriting a partition is fast relative to the batch interval. The value is
    fixed by the first batch written to a store.
    """
    partition_days_key = f"days per part of {OUTCOMES_TABLE}"
    days_per_part = store.snapshot().notes.get(partition_days_key, days_per_part)
    lookahead = payment_window.days // days_per_part + 1

    def to_partition(timestamp: Column) -> Column:
        return F.floor(F.unix_date(F.to_date(timestamp)) / days_per_part)

    def settle_batch(batch: DataFrame, commit: Commit) -> None:
        order_date = F.col("order_date")
        paid_at = F.col("paid_at")
        min_order_date = F.coalesce(
            order_date,
            paid_at - interval_literal(seconds=payment_window.total_seconds()),
        )
        affected = batch.select(
            F.explode(
                F.sequence(
                    to_partition(min_order_date),
                    to_partition(F.coalesce(order_date, paid_at)),
                )
            )
        ).distinct()
        partitions = [value for (value,) in affected.collect()]

        new_payments = (
            batch.filter(paid_at.isNotNull()).select(*_PAYMENT_COLUMNS).distinct()
        )
        commit.append(
            PAYMENTS_TABLE,
            new_payments.repartitionByRange(paid_at, "payment_id"),
            to_partition(paid_at),
        )
        candidates = commit.read(
            PAYMENTS_TABLE,
            {value + offset for value in partitions for offset in range(lookahead + 1)},
        )
        new_orders = batch.filter(order_date.isNotNull()).select(*_ORDER_COLUMNS)
        commit.notes[partition_days_key] = days_per_part
        if OUTCOMES_TABLE not in commit:
            commit.write(
                OUTCOMES_TABLE,
                _repartition_by_time(
                    compute_settlements(new_orders, candidates, payment_window)
                ),
                to_partition(order_date),
            )
            return

        with staged(
            batch.select("order_id").distinct(), "named-orders"
        ) as batch_order_ids:
            existing = commit.read(OUTCOMES_TABLE, partitions).join(
                batch_order_ids, "order_id", "semi"
            )
            order_payments = lookup(
                candidates, batch_order_ids, "order_id", "semi"
            ).select(*_PAYMENT_COLUMNS)
            outcomes = compute_settlements(
                new_orders.union(existing.select(*_ORDER_COLUMNS)),
                order_payments,
                payment_window,
            )
            with staged(outcomes.subtract(existing), "changed-outcomes") as changed:
                if changed_partitions := [
                    value
                    for (value,) in changed.select(to_partition(order_date))
                    .distinct()
                    .collect()
                ]:
                    unchanged = commit.read(OUTCOMES_TABLE, changed_partitions).join(
                        changed, "order_id", "anti"
                    )
                    commit.replace_parts(
                        OUTCOMES_TABLE,
                        _repartition_by_time(unchanged.union(changed)),
                        to_partition(order_date),
                        changed_partitions,
                    )

    valid_orders = orders.filter("order_date IS NOT NULL").select(*_ORDER_COLUMNS)
    settled_payments = payments.filter(
        F.col("status").isin(*SETTLED_PAYMENT_STATUSES)
    ).dropna(subset=["order_id", "paid_at"])
    return start(
        union_by_name([valid_orders, settled_payments.select(*_PAYMENT_COLUMNS)]),
        store,
        OUTCOMES_TABLE,
        settle_batch,
        trigger,
    )


def _repartition_by_time(outcomes: DataFrame) -> DataFrame:
    """Range-partition by order date so that tasks don't each write a small file to every table partition."""
    return outcomes.repartitionByRange("order_date", "order_id")
