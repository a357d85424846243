"""The six fact tables: deduplicated source rows with their natural keys and timestamps resolved to dimension keys."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    calendar_key,
    in_period,
    date_key_to_month,
    date_key_to_ordinal,
)
from tillhouse.functions.measures import channel_key, is_sold, is_known_channel
from tillhouse.operators.constraints import (
    count_failures,
    first_violation,
    row_conditions,
)
from tillhouse.operators.counting import count_distinct_ids
from tillhouse.operators.lookup import has_duplicate_skew, lookup
from tillhouse.operators.partitioning import repartition_by_key, repartition_by_position
from tillhouse.operators.sizing import (
    fits_broadcast,
    sample_for_planning,
    estimate_task_count,
)
from tillhouse.schema import FACTS, SOURCES
from tillhouse.settings import Settings
from tillhouse.sources.store import Commit

if TYPE_CHECKING:
    from tillhouse.warehouse.star import Star

# The source column from which each dimension key is looked up.
NATURAL_KEYS = {
    "product_key": "product_id",
    "store_key": "store_id",
    "province_key": "shipping_address_id",
    "customer_key": "customer_id",
}
_SAMPLE_ROWS_PER_TASK = 100


@dataclass(frozen=True)
class FactSource:
    """Source-to-target column mapping for a fact table. Unlisted columns are copied from the source table."""

    table: str
    has_channel: bool = False
    dated_by: Mapping[str, str] = field(default_factory=dict)
    formulas: Mapping[str, str] = field(default_factory=dict)
    looked_up: tuple[str, ...] = ()
    from_order: tuple[str, ...] = ()

    def computed(self, settings: Settings) -> dict[str, Column]:
        """Return the columns derived from the source row alone."""
        columns = {name: F.expr(formula) for name, formula in self.formulas.items()}
        columns |= {
            key: calendar_key(timestamp_col, settings)
            for key, timestamp_col in self.dated_by.items()
        }
        return columns | (
            {"channel_key": channel_key(settings)} if self.has_channel else {}
        )


_BUYER = ("customer_key", "channel_key", "store_key")

FACT_SOURCES = {
    "fact_order": FactSource(
        "sales_order",
        has_channel=True,
        dated_by={"date_key": "order_date"},
        formulas={"amount_with_tax_without_shipping": "total_amount - shipping_fee"},
        looked_up=("store_key", "province_key", "customer_key"),
    ),
    "fact_order_item": FactSource(
        "sales_order_item",
        looked_up=("product_key",),
        from_order=(*_BUYER, "date_key", "order_status", "province_key"),
    ),
    "fact_payment": FactSource(
        "payment", dated_by={"payment_date_key": "paid_at"}, from_order=_BUYER
    ),
    "fact_shipment": FactSource(
        "shipment",
        dated_by={
            "shipped_date_key": "shipped_at",
            "delivered_date_key": "delivered_at",
        },
        from_order=_BUYER,
    ),
    "fact_web_session": FactSource(
        "web_session", dated_by={"date_key": "started_at"}, looked_up=("customer_key",)
    ),
    "fact_nps_response": FactSource(
        "nps_response",
        has_channel=True,
        dated_by={"date_key": "responded_at"},
        looked_up=("customer_key",),
    ),
}


def rejects_table(fact: str) -> str:
    return fact.replace("fact_", "rejected_")


def select_valid_rows(
    star: Star, fact: str, columns: Sequence[str], only_sold: bool = False
) -> DataFrame:
    """Select `columns` from the rows that meet the fact's constraints, optionally for sold orders only.

    Rows are filtered and columns pruned at the scan to minimize the deduplication shuffle.
    """
    table = FACTS[fact]
    df = _valid_source_rows(star, fact)
    if only_sold and fact == "fact_order":
        df = df.filter(is_sold(star.settings))
    target_columns = {
        *columns,
        *(key for key in FACT_SOURCES[fact].looked_up if key in table.required),
    }
    df = df.select(_required_source_columns(fact, df, target_columns))
    # Callers that request the id will join on it, and can then reuse the partitioning.
    df = df.dropDuplicates([table.id]) if table.id in columns else df.distinct()
    keyed_df = _with_dimension_keys(star, fact, df, target_columns, "inner")
    return _with_order_columns(
        star, fact, keyed_df, target_columns, "inner", only_sold
    ).select(*columns)


def partition_date_key(fact: str) -> str:
    """Return the date key column used to partition a fact table."""
    return next(
        key for key, parent in FACTS[fact].references.items() if parent == "dim_date"
    )


def load(star: Star, fact: str, commit: Commit, append: bool = False) -> None:
    """Write the fact table and its rejected rows (id, reason and raw source row) in a single pass."""
    table = FACTS[fact]
    date_col = partition_date_key(fact)
    is_rejected = F.col("reason").isNotNull()
    source_df = star.extract.delivered(FACT_SOURCES[fact].table)
    if star.settings.store_facts_by_month:
        df = _repartition_and_deduplicate(star, fact, source_df)
        month = F.when(~is_rejected, date_key_to_month(date_col))
        sort_columns = [date_col]
    else:
        # Duplicates share an order_id, so deduplication can reuse the shuffle for the order join.
        key = "order_id" if FACT_SOURCES[fact].from_order else table.id
        df = resolve_fact_rows(
            star, fact, repartition_by_key(source_df, key, [source_df]).distinct()
        )
        month = None
        sort_columns = []
    tables = {
        fact: list(table.columns),
        rejects_table(fact): [table.id, "reason", "source_row"],
    }
    commit.route(
        df,
        F.when(is_rejected, rejects_table(fact)).otherwise(fact),
        tables,
        month,
        sort_columns,
        append,
    )


def resolve_fact_rows(star: Star, fact: str, source_df: DataFrame) -> DataFrame:
    """Map each source row to the fact's columns, populating `reason` and `source_row` for rejected rows."""
    table, source = FACTS[fact], FACT_SOURCES[fact]
    df = source_df.withColumns(source.computed(star.settings))
    df = _with_order_columns(
        star,
        fact,
        _with_dimension_keys(star, fact, df, table.columns, "left"),
        table.columns,
        "left",
    )

    reason = first_violation(table)
    if source.from_order:
        reason = F.when(F.col("channel_key").isNull(), "order_not_loaded").otherwise(
            reason
        )
    source_row = F.when(
        F.col("reason").isNotNull(), F.struct(*SOURCES[source.table].columns)
    )
    return df.withColumn("reason", reason).select(
        *table.columns, "reason", source_row.alias("source_row")
    )


def breaches(star: Star, fact: str) -> DataFrame:
    """Count the source rows that would violate each of the fact's constraints: table_name, column_name, breaches.

    Unlike a lenient load, this counts duplicate ids, and every violation in a row rather than only the first.
    Line items, payments and shipments with no matching order are excluded.
    """
    table, source = FACTS[fact], FACT_SOURCES[fact]
    conditions = row_conditions(table)
    df = _source_rows(star, fact)
    df = _with_dimension_keys(
        star,
        fact,
        df.groupBy(_required_source_columns(fact, df, conditions)).count(),
        conditions,
        "left",
    )
    if source.from_order:
        inherited = [column for column in source.from_order if column in conditions]
        orders = (
            _source_rows(star, "fact_order")
            .select("order_id", *inherited)
            .dropDuplicates(["order_id"])
        )
        df = lookup(
            df,
            orders,
            "order_id",
            "inner",
            profile=star.extract.delivered(source.table),
        )
    return count_failures(df, table, conditions | {table.id: "count = 1"})


def sold_orders(star: Star, *columns: str) -> DataFrame:
    """Select `columns` from the loaded orders that count as sales."""
    if "fact_order" not in star.stored:
        return select_valid_rows(star, "fact_order", columns, only_sold=True)
    return star.stored["fact_order"].filter(is_sold(star.settings)).select(*columns)


def sold_lines(star: Star, *columns: str) -> DataFrame:
    """Select `columns`, which may include the order's province_key, from the loaded line items of sold orders."""
    if "fact_order_item" not in star.stored:
        return select_valid_rows(star, "fact_order_item", columns, only_sold=True)
    lines = star.stored["fact_order_item"].filter(
        is_sold(star.settings, "order_status")
    )
    if "province_key" in columns:
        lines = lines.select(
            "order_item_id",
            "order_id",
            *(name for name in columns if name != "province_key"),
        )
        lines = lookup(
            lines, sold_orders(star, "order_id", "province_key"), "order_id", "inner"
        )
    return lines.select(*columns)


def session_counts(star: Star, *columns: str) -> DataFrame:
    """Return the `count` of loaded sessions grouped by `columns`, which must not include customer_key."""
    if "fact_web_session" in star.stored:
        return star.read("fact_web_session", *columns).groupBy(*columns).count()
    return count_distinct_ids(
        _valid_source_rows(star, "fact_web_session").select("session_id", *columns),
        "session_id",
    )


def count_sessions_by_visitor(star: Star, *periods: Column | str) -> DataFrame:
    """Count loaded sessions by visitor and by `periods` derived from date_key: visitor, is_known, count.

    Rows where is_known is false represent anonymous sessions. When reading from the source, customers are
    joined after aggregation to avoid skew, since even the most active customer then has one row per period.
    """
    if "fact_web_session" in star.stored:
        sessions = star.read("fact_web_session", "date_key", "customer_key")
        counts = sessions.groupBy(
            *periods, F.col("customer_key").alias("visitor")
        ).count()
        return counts.withColumn("is_known", F.col("visitor").isNotNull())
    sessions = _valid_source_rows(star, "fact_web_session").withColumnRenamed(
        "customer_id", "visitor"
    )
    counts = count_distinct_ids(
        sessions.select("session_id", *periods, "visitor"), "session_id"
    )
    customers = star.extract.distinct("customer_account").selectExpr(
        "customer_id AS visitor", "true AS is_known"
    )
    return counts.join(customers, "visitor", "left").fillna(False, ["is_known"])


def _repartition_and_deduplicate(
    star: Star, fact: str, source_df: DataFrame
) -> DataFrame:
    """Resolve and deduplicate the rows, using a single shuffle to co-locate both duplicates and adjacent dates.

    Range partitioning by date and id splits a skewed day across tasks, but computing the bounds takes an extra pass.
    A source small enough to broadcast skips it, as no month can overload a task. For a large source, the task count
    scales with its size and the bounds come from a sample's date distribution, which avoids running the lookups twice.
    """
    date_col = partition_date_key(fact)
    df = resolve_fact_rows(
        star, fact, source_df.distinct() if has_duplicate_skew(source_df) else source_df
    )
    if num_tasks := estimate_task_count(source_df):
        daily_counts = _count_sample_by_day(
            star,
            fact,
            sample_for_planning(source_df, _SAMPLE_ROWS_PER_TASK * num_tasks),
        )
        return (
            repartition_by_position(
                df,
                "run",
                date_key_to_ordinal(date_col),
                FACTS[fact].id,
                daily_counts,
                num_tasks,
            )
            .distinct()
            .drop("run")
        )
    if fits_broadcast(source_df):
        return (
            df.withColumn("month", date_key_to_month(date_col))
            .repartition("month")
            .distinct()
            .drop("month")
        )
    return df.repartitionByRange(date_col, FACTS[fact].id).distinct()


def _count_sample_by_day(
    star: Star, fact: str, sample: DataFrame
) -> dict[int | None, int]:
    """Count sampled rows per calendar day, keyed by `date_key_to_ordinal`, or by None for rows with no date key."""
    date_col = partition_date_key(fact)
    df = sample.withColumns(FACT_SOURCES[fact].computed(star.settings))
    if date_col in df.columns:
        return dict(df.groupBy(date_key_to_ordinal(date_col)).count().collect())
    # Force a sort-merge join: Spark underestimates this two-column projection and would broadcast millions of orders.
    orders = star.read("fact_order", "order_id", date_col).hint("merge")
    counts_by_order = df.groupBy("order_id").count().join(orders, "order_id", "left")
    return dict(
        counts_by_order.groupBy(date_key_to_ordinal(date_col)).sum("count").collect()
    )


def _valid_source_rows(star: Star, fact: str) -> DataFrame:
    """Return the source rows, including duplicates, that meet all constraints that can be checked without a join.

    Required channel and date keys are checked on their source columns to allow predicate pushdown.
    """
    source = FACT_SOURCES[fact]
    df = _source_rows(star, fact)
    predicates = []
    for column, condition in row_conditions(FACTS[fact]).items():
        if column in source.dated_by:
            predicates.append(in_period(source.dated_by[column], star.settings))
        elif column in df.columns:
            predicates.append(
                is_known_channel(star.settings)
                if column == "channel_key"
                else F.expr(condition)
            )
    return df.filter(reduce(operator.and_, predicates))


def _source_rows(star: Star, fact: str) -> DataFrame:
    source = FACT_SOURCES[fact]
    return star.extract.delivered(source.table).withColumns(
        source.computed(star.settings)
    )


def _required_source_columns(
    fact: str, df: DataFrame, target_columns: Collection[str]
) -> list[str]:
    """Return the source columns needed to derive `target_columns`."""
    source = FACT_SOURCES[fact]
    required = {
        FACTS[fact].id,
        *target_columns,
        *(NATURAL_KEYS[key] for key in source.looked_up if key in target_columns),
    }
    return [
        column
        for column in df.columns
        if column in required or (source.from_order and column == "order_id")
    ]


def _with_dimension_keys(
    star: Star,
    fact: str,
    df: DataFrame,
    target_columns: Collection[str],
    how_required: str,
) -> DataFrame:
    """Look up the dimension keys in `target_columns`. Unmatched optional keys are null."""
    source = FACT_SOURCES[fact]
    for key in source.looked_up:
        if key in target_columns:
            how = how_required if key in FACTS[fact].required else "left"
            df = lookup(
                df,
                _keys(star, key),
                NATURAL_KEYS[key],
                how,
                profile=star.extract.delivered(source.table),
            )
    return df


def _keys(star: Star, key: str) -> DataFrame:
    if key != "province_key":
        return star.read(f"dim_{key.removesuffix('_key')}", NATURAL_KEYS[key], key)
    addresses = star.extract.by_id("address", "province_id")
    provinces = star.read("dim_province", "province_id", key)
    joined = lookup(
        addresses,
        provinces,
        "province_id",
        "inner",
        profile=star.extract.delivered("address"),
    )
    return joined.select(F.col("address_id").alias(NATURAL_KEYS[key]), key)


def _with_order_columns(
    star: Star,
    fact: str,
    df: DataFrame,
    target_columns: Collection[str],
    how: str,
    only_sold: bool = False,
) -> DataFrame:
    """Join inherited `target_columns` from the loaded order, so keys are looked up per order, not per line item."""
    source = FACT_SOURCES[fact]
    if not source.from_order:
        return df
    inherited = [column for column in source.from_order if column in target_columns]
    order_columns = [
        "order_id",
        *(column.removeprefix("order_") for column in inherited),
    ]
    orders = (
        sold_orders(star, *order_columns)
        if only_sold
        else star.read("fact_order", *order_columns)
    )
    source_df = star.extract.delivered(source.table)
    return lookup(
        df, orders.toDF("order_id", *inherited), "order_id", how, profile=source_df
    )
