"""Standalone jobs that each run one data-quality check on a source directory and return one row per violation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import amounts, fulfilment, integrity, timeline
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.extract import Extract


def dq_unique_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate ids, emails, SKUs and province codes."""
    return integrity.unique_keys(Extract.open(spark, source_dir, settings))


def dq_foreign_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find rows whose foreign key has no match in the referenced table."""
    return integrity.foreign_keys(Extract.open(spark, source_dir, settings))


def dq_domains(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find values outside their allowed set or range, and non-ASCII emails."""
    return integrity.domains(Extract.open(spark, source_dir, settings))


def dq_address_single_owner(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find customer addresses used by more than one customer."""
    return integrity.address_single_owner(Extract.open(spark, source_dir, settings))


def dq_line_amounts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find line items with an incorrect total, a list price mismatch, or a duplicate product within the order."""
    return amounts.line_amounts(Extract.open(spark, source_dir, settings))


def dq_order_amounts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders with no line items or an incorrect subtotal, tax or total."""
    return amounts.order_amounts(Extract.open(spark, source_dir, settings))


def dq_channel_and_shipping(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders whose store, shipping address or shipping fee is inconsistent with their channel."""
    return fulfilment.channel_and_shipping(Extract.open(spark, source_dir, settings))


def dq_order_states(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders with the wrong number of payments or shipments, or an invalid status combination."""
    return fulfilment.order_states(Extract.open(spark, source_dir, settings))


def dq_payments(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find payments that are inconsistent with their status or their order."""
    return fulfilment.payments(Extract.open(spark, source_dir, settings))


def dq_shipment_fields(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find shipments with inconsistent timestamps or tracking numbers."""
    return fulfilment.shipment_fields(Extract.open(spark, source_dir, settings))


def dq_time_bounds(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find timestamps after the cutoff or outside the period or store hours, and end times before their start."""
    return timeline.time_bounds(Extract.open(spark, source_dir, settings))


def dq_created_before_use(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find records that reference a customer or address before it was created."""
    return timeline.created_before_use(Extract.open(spark, source_dir, settings))


def dq_order_within_session(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find online orders that don't fall within any of the customer's sessions."""
    return timeline.order_within_session(Extract.open(spark, source_dir, settings))


def dq_survey_after_fulfilment(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find survey responses submitted before the customer was eligible for a survey."""
    return timeline.survey_after_fulfilment(Extract.open(spark, source_dir, settings))


def dq_inactive_customers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find customers marked inactive despite a recent order."""
    return timeline.inactive_customers(Extract.open(spark, source_dir, settings))
