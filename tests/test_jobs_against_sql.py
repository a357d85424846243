"""Jobs that can be expressed in plain SQL must return exactly the same rows as their reference query."""

from __future__ import annotations

from concurrent.futures import Future
from typing import NamedTuple

import pytest
from tests.sessions import NO_BROADCAST, explain_plan, written_plans
from tillhouse import TableStore

APPROXIMATE_JOBS = {
    "approx_active_users",
    "approx_ticket_percentiles",
    "sales_forecast_daily",
    "customer_dormancy_model",
    "delivery_time_model",
    "detractor_comment_model",
}

# The edge-case extract exercises the large-table code paths: salted shuffle joins and range-partitioned row numbering.
SOURCES = {"small_dir": {}, "awkward_dir": NO_BROADCAST, "empty_dir": {}}


class Outcome(NamedTuple):
    columns: list[tuple[str, str]]
    rows: list
    plan: str


class Run(NamedTuple):
    source_dir: str
    may_broadcast: bool
    outcomes: dict[str, Future[Outcome]]
    written: list[str]


def unwanted_nodes(plans: list[str], may_broadcast: bool) -> set[str]:
    disallowed = [
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "InPandas",
    ]
    if not may_broadcast:
        disallowed.append("BroadcastExchange")
    return {node for plan in plans for node in disallowed if node in plan}


def test_write_plans_expose_cross_join_in_materialized_table(spark, no_broadcast):
    with written_plans(spark) as plans:
        stored_df = TableStore(spark).write(
            "pairs", spark.range(2).crossJoin(spark.range(2).toDF("other"))
        )
    assert (
        unwanted_nodes([explain_plan(stored_df)], False),
        unwanted_nodes(plans, False),
    ) == (set(), {"CartesianProduct"})
