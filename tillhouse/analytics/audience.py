"""Active user counts for rolling windows and time grains beyond the calendar month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_to_date
from tillhouse.operators.levels import sum_spans_by_day
from tillhouse.warehouse.facts import count_sessions_by_visitor
from tillhouse.warehouse.star import Star

# 2^14 registers: 16 kB per day, and a standard error below 1%.
SKETCH_BITS = 14


def rolling_active_users(star: Star, windows: Sequence[int] = (7, 30)) -> DataFrame:
    """Return exact active user counts for each day and trailing window length.

    Each visit marks a customer as active until it leaves the window or their next visit occurs. A customer's
    spans never overlap, so summing them gives the distinct count at a cost independent of the
    window length.
    """
    lengths = sorted(set(windows))
    # Anonymous sessions share one visitor key, but skew is bounded: each visitor has at most one row per day.
    visits_df = count_sessions_by_visitor(star, "date_key").withColumn(
        "since", date_key_to_date()
    )
    visits_df = visits_df.withColumn(
        "next_visit",
        F.lead("since").over(Window.partitionBy("visitor").orderBy("since")),
    )

    measures = {}
    for days in lengths:
        measures[f"identified_{days}"] = f"int(days = {days} AND is_known)"
        measures[f"anonymous_{days}"] = f"if(days = {days} AND NOT is_known, count, 0)"
    spans_df = visits_df.withColumn("days", F.explode(F.lit(lengths))).selectExpr(
        "since",
        "least(date_add(since, days), if(is_known, next_visit, NULL)) AS until",
        *(f"{expr} AS {name}" for name, expr in measures.items()),
    )
    daily_df = sum_spans_by_day(
        spans_df, list(measures), star.settings.first_day, star.settings.last_day
    )
    structs = (
        f"struct({n} AS window_days, identified_{n} AS identified, anonymous_{n} AS anonymous)"
        for n in lengths
    )
    by_window_df = daily_df.selectExpr("day", f"inline(array({', '.join(structs)}))")
    return by_window_df.withColumn("active_users", F.expr("identified + anonymous"))


def daily_visitor_sketches(star: Star) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customers and count anonymous sessions for each day."""
    daily_df = (
        count_sessions_by_visitor(star, "date_key")
        .groupBy("date_key")
        .agg(
            F.hll_sketch_agg(F.expr("if(is_known, visitor, NULL)"), SKETCH_BITS).alias(
                "customers"
            ),
            F.expr("sum(if(is_known, 0, count)) AS anonymous"),
        )
    )
    return daily_df.select(date_key_to_date().alias("day"), "customers", "anonymous")


def estimate_active_users(sketches_df: DataFrame, first_day: date) -> DataFrame:
    """Estimate active users per day, week, month, quarter and overall using only `daily_visitor_sketches` output."""
    starts = {"day": "day"} | {
        grain: f"trunc(day, '{grain}')" for grain in ("week", "month", "quarter")
    }
    starts["all"] = f"DATE '{first_day}'"
    periods = ", ".join(
        f"struct('{grain}' AS grain, {start} AS period_start)"
        for grain, start in starts.items()
    )
    merged_df = (
        sketches_df.selectExpr("*", f"inline(array({periods}))")
        .groupBy("grain", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("identified"),
            F.sum("anonymous").alias("anonymous"),
        )
    )
    return merged_df.withColumn("active_users", F.expr("identified + anonymous"))
