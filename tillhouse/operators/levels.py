"""Daily totals over date spans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name


def sum_spans_by_day(
    spans: DataFrame, amount_columns: Sequence[str], first_day: date, last_day: date
) -> DataFrame:
    """Sum each amount column over the spans active on each day of the period.

    A span runs from `since` (inclusive) to `until` (exclusive, null if open-ended). Regardless of length, it
    produces just two rows, a positive and a negative delta. Deltas are aggregated by day, so the running
    total processes only one row per calendar day.
    """
    start_sql = f"DATE '{first_day}'"
    exclusive_end_sql = f"date_add(DATE '{last_day}', 1)"
    clipped_spans = spans.filter("since IS NOT NULL").selectExpr(
        f"greatest(since, {start_sql}) AS since",
        f"least(until, {exclusive_end_sql}) AS until",
        *amount_columns,
    )
    deltas = clipped_spans.filter("since < until").selectExpr(
        "inline(array(struct(since AS day, 1 AS sign), struct(until AS day, -1 AS sign)))",
        *amount_columns,
    )
    date_spine = spans.sparkSession.sql(
        f"SELECT explode(sequence({start_sql}, DATE '{last_day}')) AS day"
    )
    daily_deltas = (
        union_by_name([date_spine, deltas])
        .filter(f"day < {exclusive_end_sql}")
        .groupBy("day")
        .agg(
            *(
                F.expr(
                    f"coalesce(sum(if(sign > 0, {amount}, -{amount})), 0) AS {amount}"
                )
                for amount in amount_columns
            )
        )
    )
    running_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_deltas.select(
        "day",
        *(
            F.sum(amount).over(running_window).alias(amount)
            for amount in amount_columns
        ),
    )
