"""The six dimensions. Surrogate keys run 1..n in source id order and are regenerated on every build."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_key, date_key
from tillhouse.operators.frames import literal_rows, full_outer_join_all
from tillhouse.operators.lookup import lookup
from tillhouse.operators.numbering import with_catalog_row_numbers, with_row_numbers
from tillhouse.settings import Settings
from tillhouse.sources.extract import Extract

if TYPE_CHECKING:
    from tillhouse.warehouse.star import Star


def build_calendar(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build the date dimension with one row per day from `first_day` to `last_day`, inclusive."""
    days = spark.range((last_day - first_day).days + 1, numPartitions=1)
    return days.selectExpr(
        f"date_add(DATE '{first_day}', int(id)) AS calendar_date"
    ).select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        *(
            F.expr(f"{part}(calendar_date) AS {part}")
            for part in ("year", "month", "day", "quarter")
        ),
    )


def channels(spark: SparkSession, settings: Settings) -> DataFrame:
    rows = [
        {
            "channel_key": key,
            "channel_id": channel.id,
            "code": channel.code,
            "name": channel.name,
        }
        for key, channel in settings.channels_by_key.items()
    ]
    return literal_rows(
        spark, rows, "channel_key bigint, channel_id int, code string, name string"
    )


def assign_surrogate_keys(star: Star, name: str) -> DataFrame:
    """Return a dimension's deduplicated source rows with their surrogate keys."""
    if name == "dim_date":
        return build_calendar(
            star.spark, star.settings.first_day, star.settings.last_day
        )
    if name == "dim_channel":
        return channels(star.spark, star.settings)
    if name == "dim_customer":
        source_df = star.extract.delivered("customer_account")
        customers = source_df.dropDuplicates(["customer_id"])
        if not star.number_customers:
            return customers.withColumn("customer_key", F.col("customer_id"))
        return with_row_numbers(
            customers, ["customer_id"], "customer_key", profile=source_df
        )
    entity = name.removeprefix("dim_")
    return with_catalog_row_numbers(
        star.extract.delivered(entity), [f"{entity}_id"], f"{entity}_key"
    )


def build_dimension(star: Star, name: str, columns: Sequence[str]) -> DataFrame:
    members = star.members(name)
    if not set(columns) <= set(members.columns):
        members = {"dim_product": with_categories, "dim_store": with_location}[name](
            members, star.extract
        )
    return members.select(*columns)


def with_categories(products: DataFrame, extract: Extract) -> DataFrame:
    """Denormalize the category name and its direct parent's name (`family`) onto each product."""
    categories = extract.delivered("product_category")
    with_category = lookup(
        products,
        categories.selectExpr("category_id", "name AS category", "parent_id"),
        "category_id",
    )
    return lookup(
        with_category,
        categories.selectExpr("category_id AS parent_id", "name AS family"),
        "parent_id",
    )


def with_location(stores: DataFrame, extract: Extract) -> DataFrame:
    """Add the city, postal code and province name of each store's address."""
    with_address = lookup(
        stores,
        extract.distinct("address", "city", "postal_code", "province_id"),
        "address_id",
    )
    return lookup(
        with_address,
        extract.delivered("province").selectExpr("province_id", "name AS province"),
        "province_id",
    )


def calendar_coverage(calendar: DataFrame, extract: Extract) -> DataFrame:
    """Return the period's calendar with daily order, session and response counts.

    An extra row with null calendar columns counts the events whose timestamp is null or outside the period.
    """
    event_sources = {
        "orders": ("sales_order", "order_date"),
        "sessions": ("web_session", "started_at"),
        "responses": ("nps_response", "responded_at"),
    }
    counts = [
        extract.counts(
            table, calendar_key(timestamp_col, extract.settings).alias("date_key")
        ).toDF("date_key", name)
        for name, (table, timestamp_col) in event_sources.items()
    ]
    null_date_row = extract.spark.sql("SELECT int(NULL) AS date_key")
    return full_outer_join_all(
        calendar, null_date_row, *counts, on=["date_key"]
    ).fillna(0, list(event_sources))
