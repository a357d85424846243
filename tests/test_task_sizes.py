"""Test that partition counts scale with input size, keeping task sizes bounded without changing results."""

from __future__ import annotations

import re
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import extracts
from tests.comparison import assert_matches_sql
from tests.sessions import configured, explain_plan, written_plans
from tillhouse import Extract, Settings, TableStore, plain_sql
from tillhouse.analytics.jobs import sales_by_traffic_source
from tillhouse.operators import sizing
from tillhouse.operators.partitioning import repartition_by_key
from tillhouse.quality.checks import CHECKS
from tillhouse.reconciliation.controls import value_drift
from tillhouse.warehouse.loading import publish_tables, rejection_summary

ROWS = 3000
PARTITIONS = 2


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory) -> str:
    """Write synthetic data with duplicates. A third of the sessions fall on one day, and a third outside the period."""
    tables = extracts.make_clean_extract()
    ids = [*range(1, ROWS + 1), *range(1, 60)]

    def make_timestamp(n: int) -> str:
        return f"2024-05-{n % 28 + 1:02} 12:00:00"

    def make_session_start(n: int) -> str:
        return (make_timestamp(n), make_timestamp(9), "2020-01-01 12:00:00")[n % 3]

    orders = [
        tables["sales_order"][1] | {"order_id": n, "order_date": make_timestamp(n)}
        for n in ids
    ]
    large_tables = {
        "sales_order": orders,
        "sales_order_item": [
            tables["sales_order_item"][0] | {"order_item_id": n, "order_id": n + 5}
            for n in ids
        ],
        "payment": [
            tables["payment"][0] | {"payment_id": n, "order_id": n + 5} for n in ids
        ],
        "web_session": [
            tables["web_session"][0]
            | {"session_id": n, "started_at": make_session_start(n)}
            for n in ids
        ],
        "sales_order_change": [
            orders[0]
            | {"change_id": 1, "batch_no": 1, "order_date": "2024-06-02 12:00:00"},
            orders[1] | {"change_id": 2, "batch_no": 2, "operation": "DELETE"},
        ],
    }
    return extracts.write(tables | large_tables, tmp_path_factory.mktemp("large"))


@pytest.fixture(scope="module")
def extract(spark, source_dir) -> Extract:
    return Extract.open(spark, source_dir)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Lower the target task size so the tables need far more shuffle partitions than the session default."""
    with (
        patch.object(sizing, "BYTES_PER_TASK", 3000),
        configured(spark, {"spark.sql.shuffle.partitions": str(PARTITIONS)}),
    ):
        yield


def rows_per_file(df) -> list[int]:
    return [
        pq.read_metadata(unquote(urlparse(file).path)).num_rows
        for file in df.inputFiles()
    ]


@pytest.mark.parametrize("fact", ["fact_web_session", "fact_order_item"])
def test_load_splits_skewed_month_or_day_into_bounded_tasks(
    spark, extract, source_dir, fact
):
    stored_df = publish_tables(extract, TableStore(spark), fact).read(fact)
    assert max(rows_per_file(stored_df)) < ROWS / 4
    assert_matches_sql(stored_df, plain_sql.load_statement(fact), source_dir)


def shuffle_task_counts(key: str, plan: str) -> list[int]:
    """Return the task count of each shuffle whose first partitioning column is `key`."""
    return [
        int(count)
        for count in re.findall(rf"hashpartitioning\({key}#[^)]*, (\d+)\)", plan)
    ]


def test_hot_key_does_not_skew_partitions(spark):
    df = spark.range(ROWS, numPartitions=8).selectExpr("if(id % 2 = 0, 7, id) AS key")
    partition_sizes = (
        repartition_by_key(df, "key", [df])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < ROWS / 4


def test_rejected_rows_are_written_in_bounded_tasks(spark, extract):
    store = TableStore(spark)
    publish_tables(extract, store, "fact_web_session")
    assert max(rows_per_file(store.read("rejected_web_session"))) < ROWS / 4
    assert rejection_summary(store.snapshot()).collect() == [
        ("fact_web_session", "bad_date", ROWS // 3, 2)
    ]


def test_value_drift_shuffles_each_extract_once_with_scaled_partitions(extract):
    other_extract = extract.with_table(
        "web_session", extract.delivered("web_session").filter("session_id > 100")
    )
    drift_df = value_drift(extract, other_extract)
    left_tasks, right_tasks = shuffle_task_counts("session_id", explain_plan(drift_df))
    assert left_tasks == right_tasks > PARTITIONS
    assert ("session_day", ROWS - 100, 0) in drift_df.collect()


def test_traffic_attribution_scales_partitions_with_input_size(spark, source_dir):
    attributed_df = sales_by_traffic_source(spark, source_dir)
    assert (
        max(shuffle_task_counts("customer_id", explain_plan(attributed_df)))
        > PARTITIONS
    )
    assert_matches_sql(
        attributed_df, plain_sql.load_statement("sales_by_traffic_source"), source_dir
    )


def test_foreign_key_check_scales_partitions_and_avoids_large_broadcast(
    spark, extract, source_dir
):
    broadcast_threshold = sizing.input_bytes(extract.delivered("sales_order")) // 2
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        result_df = CHECKS["dq_foreign_keys"].run(extract)
        assert (
            sum(
                count > PARTITIONS
                for count in shuffle_task_counts("order_id", explain_plan(result_df))
            )
            == 4
        )
        assert explain_plan(result_df).count("SortMergeJoin LeftAnti") == 2
        assert_matches_sql(
            result_df, plain_sql.load_statement("dq_foreign_keys"), source_dir
        )


@pytest.mark.parametrize(
    "name, key",
    [
        ("dq_unique_keys", "value"),
        ("dq_order_states", "order_id"),
        ("dq_line_amounts", "order_id"),
    ],
)
def test_quality_checks_scale_partitions_with_input_size(
    extract, source_dir, name, key
):
    result_df = CHECKS[name].run(extract)
    assert max(shuffle_task_counts(key, explain_plan(result_df))) > PARTITIONS
    assert_matches_sql(result_df, plain_sql.load_statement(name), source_dir)


def test_unsorted_load_reuses_order_join_shuffle_for_deduplication(
    spark, no_broadcast, source_dir
):
    unsorted_extract = Extract.open(
        spark, source_dir, Settings(store_facts_by_month=False)
    )
    with written_plans(spark) as plans:
        star = publish_tables(
            unsorted_extract, TableStore(spark), "fact_order", "fact_payment"
        )
    (payment_plan,) = [plan for plan in plans if "payment_id" in plan]
    assert (
        payment_plan.count("hashpartitioning")
        == len(shuffle_task_counts("order_id", payment_plan))
        == 2
    )
    assert_matches_sql(
        star.read("fact_payment"), plain_sql.load_statement("fact_payment"), source_dir
    )
