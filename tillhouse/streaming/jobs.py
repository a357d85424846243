"""Streaming jobs that process the source tables' Parquet files as they arrive in a folder.

Each job resumes from its checkpoint in `output_dir`, processes all available data, and returns the stored
result. If `trigger` has an interval, the job keeps running instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import TableStore
from tillhouse.streaming import responses, settlement, totals
from tillhouse.streaming.runner import Pace, read_stream


def stream_sales_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = Pace(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate daily sales by channel and province, including late orders and ignoring duplicates."""
    store = TableStore(spark, output_dir)
    orders_df = read_stream(spark, source_dir, "sales_order", trigger)
    totals.start_sales_daily(
        orders_df, Extract.open(spark, source_dir, settings), store, trigger
    ).awaitTermination()
    return store.read(totals.SALES_TABLE)


def stream_active_users_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = Pace(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute exact daily active user counts, even when a customer's sessions span micro-batches."""
    store = TableStore(spark, output_dir)
    sessions_df = read_stream(spark, source_dir, "web_session", trigger)
    totals.start_active_users_daily(
        sessions_df, Extract.open(spark, source_dir, settings), store, trigger
    ).awaitTermination()
    return store.read(totals.USERS_TABLE)


def stream_nps_fact_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = Pace(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load NPS responses into the fact table or its rejects table, and return each response's load outcome."""
    store = TableStore(spark, output_dir)
    responses_df = read_stream(spark, source_dir, "nps_response", trigger)
    responses.start_response_load(
        responses_df, Extract.open(spark, source_dir, settings), store, trigger
    ).awaitTermination()
    return responses.load_outcomes(store.snapshot())


def stream_order_payment_match(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = Pace(),
    settings: Settings = DEFAULTS,
    days_per_part: int = settlement.DAYS_PER_PARTITION,
) -> DataFrame:
    """Determine whether each order was paid in full within the settlement window (72 hours by default).

    A changed outcome rewrites a partition spanning `days_per_part` days, so use 1 for high order volumes.
    """
    store = TableStore(spark, output_dir)
    orders_df, payments_df = (
        read_stream(spark, source_dir, table, trigger)
        for table in ("sales_order", "payment")
    )
    settlement_window = timedelta(hours=settings.settlement_hours)
    settlement.start_settlement(
        orders_df, payments_df, settlement_window, store, trigger, days_per_part
    ).awaitTermination()
    return store.read(settlement.OUTCOMES_TABLE).select(
        "order_id", "payments", "paid_amount", "first_paid_at", "outcome"
    )
