"""Point-in-interval matching without a range join.

A range join compares every point of a key with every interval of that key, which is quadratic for a hot
key. Both operators here use a running maximum over sorted rows instead. A hot key's timeline is
range-partitioned into slices that separate tasks sweep. Each slice starts with a carry row holding the
maximum of the preceding slices.

Intervals include both endpoints. A null end means open-ended; an interval with a null start covers nothing.
Null keys never match, and points with a null timestamp are dropped. Points are deduplicated, so both inputs
can be raw source scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_micros
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ranges import RangeBounds
from tillhouse.operators.sizing import estimate_task_count

_MAX_LEVEL = 61
_UNBOUNDED_TICKS = 1 << _MAX_LEVEL
_ALL_LEVELS = f"sequence(0, {_MAX_LEVEL})"


def find_uncovered_points(
    points: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str
) -> DataFrame:
    """Return the points outside every interval of their key: all intervals started by then have already ended."""
    events, ranges = _build_timeline(points, intervals, key, at, start, end)
    events = ranges.assign(events, "_slice", key, "_time", "_tie").drop("_tie")
    events = events.withColumnRenamed("_until", "_best").withColumn(
        "_direction", F.lit(1)
    )

    carry_rows = _build_carry_rows(events.filter(_may_span_ranges(key, ranges)), [key])
    points_with_max = _sweep_running_max(
        _repartition_by_slice(events, carry_rows, key), [key]
    )
    return (
        points_with_max.filter("_best IS NULL OR _best < _time")
        .select(*points.columns)
        .distinct()
    )


def with_max_covering_rank(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    rank: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the maximum `rank` of the intervals covering each point, or null if there are none.

    The timeline is bisected recursively, and each interval is assigned to the split that separates its
    endpoints, as in a centred interval tree. Left of that split it covers all points after its start, and right
    of it all points before its end, so each half reduces to a running maximum towards the split. Each point
    probes the half containing it on every level in use. Points are exploded by level only after the shuffle.
    """
    events, ranges = _build_timeline(
        points, intervals, key, at, start, end, rank.alias("_best")
    )
    events = events.withColumn("_level", F.expr("length(bin(_time ^ _until)) - 1"))
    events = events.withColumn(
        "_time", F.expr("explode(if(_is_point, array(_time), array(_time, _until)))")
    )
    events = ranges.assign(events, "_slice", key, "_time", "_tie").drop(
        "_until", "_tie"
    )

    partitioned_df = _repartition_by_slice(
        events,
        _build_half_carry_rows(
            events.filter(_may_span_ranges(key, ranges)), key, ranges
        ),
        key,
    )
    level_mask = F.expr("bit_or(shiftleft(1L, _level))").over(
        Window.partitionBy(key, "_slice")
    )
    level_events = (
        partitioned_df.withColumn("_in_use", level_mask).withColumn(
            "_level", F.expr(f"explode(if(_is_point, {_ALL_LEVELS}, array(_level)))")
        )
        # Level 0 has no intervals; it is included only to keep uncovered points in the result.
        .filter("_level = 0 OR getbit(_in_use, _level) = 1")
    )
    # Sorting is fastest when the leading column distinguishes most rows, which a hot key doesn't.
    points_with_max = _sweep_running_max(
        _with_half_and_direction(level_events.drop("_in_use")), ["_half", "_level", key]
    )
    grouped_points = points_with_max.filter("_level = 0 OR _best IS NOT NULL").groupBy(
        *points.columns, "_slice"
    )
    return grouped_points.agg(F.max("_best").alias(name)).drop("_slice")


def _to_ticks(time_column: str) -> Column:
    """Convert to half-microsecond ticks. Points use odd ticks and interval endpoints even ones, so they never tie."""
    return 2 * to_micros(time_column)


def _build_timeline(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    *extra_columns: Column,
) -> tuple[DataFrame, RangeBounds]:
    """Union points (at `_time`) with intervals (`_time` to `_until`) and compute balanced range bounds."""
    point_events = points.filter(F.col(at).isNotNull()).withColumn(
        "_time", _to_ticks(at) + 1
    )
    valid_intervals = intervals.filter(
        f"{key} IS NOT NULL AND {start} <= coalesce({end}, {start})"
    )
    end_ticks = F.coalesce(_to_ticks(end) + 2, F.lit(_UNBOUNDED_TICKS))
    interval_events = valid_intervals.select(
        key, _to_ticks(start).alias("_time"), end_ticks.alias("_until"), *extra_columns
    )
    # The hash tiebreaker lets a boundary split rows with the same key and time. Only exact duplicates can't be split.
    events = union_by_name(
        df.withColumns(
            {"_tie": F.hash(*df.columns), "_is_point": F.lit(df is point_events)}
        )
        for df in (point_events, interval_events)
    )
    ranges = RangeBounds.of(events.select(key, "_time", "_tie"))
    return events.distinct() if ranges.has_ties else events, ranges


def _repartition_by_slice(
    events: DataFrame, carry_rows: DataFrame, key: str
) -> DataFrame:
    """Union events with their carry rows and repartition so that each task sorts a bounded amount of data."""
    unioned_df = union_by_name([events, carry_rows])
    num_tasks = estimate_task_count(events)
    return unioned_df.repartition(num_tasks, key, "_slice") if num_tasks else unioned_df


def _may_span_ranges(key: str, ranges: RangeBounds) -> Column:
    """Return whether a key may span a range boundary. All other keys have one slice and need no carry rows."""
    return F.col(key).isin(
        list({bound[key] for bound in ranges.bounds if key in bound})
    )


def _with_half_and_direction(df: DataFrame) -> DataFrame:
    """Add the half containing each row on its level, and the sweep direction towards that half's split."""
    with_half_df = df.withColumn("_half", F.expr("shiftright(_time, _level)"))
    return with_half_df.withColumn("_direction", F.expr("if((_half & 1) = 0, 1, -1)"))


def _build_carry_rows(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """For each slice of a group, return the maximum `_best` of the preceding slices in sweep order."""
    preceding_window = (
        Window.partitionBy(*group_columns)
        .orderBy(F.expr("_slice * _direction"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_maxima = df.groupBy(*group_columns, "_direction", "_slice").agg(
        F.max("_best").alias("_best")
    )
    return slice_maxima.withColumn(
        "_best", F.max("_best").over(preceding_window)
    ).filter("_best IS NOT NULL")


def _build_half_carry_rows(
    events: DataFrame, key: str, ranges: RangeBounds
) -> DataFrame:
    """Build carry rows for halves that span slices, each positioned at the start of its half's sweep."""
    endpoints = _with_half_and_direction(events.filter("NOT _is_point"))
    next_boundary = ranges.lower_bound(F.expr("_slice + int(_direction = 1)"))["_time"]
    outgoing = endpoints.withColumn("_time", next_boundary).filter(
        "shiftright(_time, _level) = _half"
    )

    # If a half extends into a slice and contains any of its points, it contains the first or the last one.
    boundary_points = (
        events.filter("_is_point")
        .groupBy(key, "_slice")
        .agg(F.explode(F.array(F.min("_time"), F.max("_time"))).alias("_time"))
    )
    incoming = _with_half_and_direction(
        boundary_points.withColumn("_level", F.explode(F.expr(_ALL_LEVELS)))
    )

    carry_rows = _build_carry_rows(
        union_by_name([outgoing, incoming]), [key, "_level", "_half"]
    )
    sweep_start_sql = (
        "if(_direction = 1, shiftleft(_half, _level), shiftleft(_half + 1, _level) - 1)"
    )
    return carry_rows.selectExpr(
        key, "_slice", "_level", "_best", f"{sweep_start_sql} AS _time"
    )


def _sweep_running_max(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the point rows with the running maximum of `_best` within each group and slice."""
    running_window = (
        Window.partitionBy(*group_columns, "_slice")
        .orderBy(
            F.expr("_time * _direction").asc_nulls_first(),
            F.asc_nulls_first("_is_point"),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn("_best", F.max("_best").over(running_window)).filter(
        "_is_point"
    )
