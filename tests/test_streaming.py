from __future__ import annotations

import os
import random
import shutil
import time
from datetime import timedelta

import pytest

from tests import extracts
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sessions import configured
from tillhouse import Extract, TableStore, plain_sql
from tillhouse.streaming import jobs, settlement, totals
from tillhouse.streaming.runner import Pace, StreamConflict, read_stream
from tillhouse.warehouse.compaction import compact_table
from tillhouse.warehouse.jobs import fact_nps_response

STREAMED = ("sales_order", "payment", "web_session", "nps_response")
JOBS = [
    jobs.stream_sales_daily,
    jobs.stream_active_users_daily,
    jobs.stream_nps_fact_load,
    jobs.stream_order_payment_match,
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_micro_batches(count):
    """Split the edge-case extract into random micro-batches to simulate late data and cross-batch duplicates."""
    tables = extracts.make_edge_case_extract()
    rng = random.Random(7)
    for name in STREAMED:
        rng.shuffle(tables[name])
    static = {name: rows for name, rows in tables.items() if name not in STREAMED}
    return [
        (static if n == 0 else {}) | {name: tables[name][n::count] for name in STREAMED}
        for n in range(count)
    ]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    first_batch, second_batch = make_micro_batches(2)
    source = extracts.write(first_batch, tmp_path)
    store = TableStore(spark)
    trigger = Pace(interval="100 milliseconds")
    orders_df = read_stream(spark, source, "sales_order", trigger)
    query = totals.start_sales_daily(
        orders_df, Extract.open(spark, source), store, trigger
    )
    try:
        query.processAllAvailable()
        extracts.write(second_batch, tmp_path, "part-1")
        # Wait twice: the first call may return after a trigger that listed the directory before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        store.read(totals.SALES_TABLE),
        plain_sql.load_statement("stream_sales_daily"),
        source,
    )


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    first_batch, second_batch = make_micro_batches(2)
    source = extracts.write(first_batch, tmp_path)
    store = TableStore(spark)
    jobs.stream_sales_daily(spark, source, store.folder)
    extracts.write(second_batch, tmp_path, "held-up")
    a_year_ago = time.time() - timedelta(days=365).total_seconds()
    os.utime(
        tmp_path / "sales_order.parquet" / "held-up.parquet", (a_year_ago, a_year_ago)
    )
    result_df = jobs.stream_sales_daily(spark, source, store.folder)
    assert_matches_sql(
        result_df, plain_sql.load_statement("stream_sales_daily"), source
    )


def test_payments_match_orders_across_partitions_in_any_arrival_order(spark, tmp_path):
    def make_order(order_id):
        return {
            "order_id": order_id,
            "order_date": "2024-03-09 23:59:59",
            "total_amount": "10",
        }

    def make_payment(payment_id, order_id, paid_at):
        return {
            "payment_id": payment_id,
            "order_id": order_id,
            "status": "PAID",
            "amount": "5",
            "paid_at": paid_at,
        }

    on_time = "2024-03-12 23:59:59"
    too_late = "2024-03-13 00:00:00"
    store = TableStore(spark)
    batches = [
        {
            "sales_order": [make_order(1), make_order(3)],
            "payment": [make_payment(1, 2, on_time)],
        },
        {"sales_order": [make_order(2)]},
        {
            "payment": [
                make_payment(2, 1, on_time),
                make_payment(3, 1, "2024-03-09 23:59:59"),
                make_payment(4, 3, too_late),
            ]
        },
    ]
    for i, tables in enumerate(batches):
        source = extracts.write(tables, tmp_path, f"part-{i}")
        streams = (
            read_stream(spark, source, table, Pace())
            for table in ("sales_order", "payment")
        )
        settlement.start_settlement(
            *streams, timedelta(hours=72), store, days_per_part=1 + i
        ).awaitTermination()
    outcomes_df = store.read(settlement.OUTCOMES_TABLE).select(
        "order_id", "payments", "outcome"
    )
    assert_same_rows(
        outcomes_df.collect(),
        [(1, 2, "settled"), (2, 1, "amount_differs"), (3, 0, "unpaid")],
    )


def test_only_partitions_with_changed_outcomes_are_rewritten(spark, tmp_path):
    tables = extracts.make_clean_extract()
    store = TableStore(spark)

    def ingest_and_list_files(batch_name, batch):
        source = extracts.write(batch, tmp_path, batch_name)
        return set(
            jobs.stream_order_payment_match(
                spark, source, store.folder, days_per_part=1
            ).inputFiles()
        )

    initial_files = ingest_and_list_files("first", tables)
    payment = tables["payment"][1]
    noop_batch = {
        "payment": [payment, payment | {"payment_id": 8, "order_id": 404}],
        "sales_order": tables["sales_order"],
    }
    assert ingest_and_list_files("second", noop_batch) == initial_files
    assert (
        len(
            initial_files
            - ingest_and_list_files("third", {"payment": [payment | {"payment_id": 9}]})
        )
        == 1
        < len(initial_files)
    )


def test_stream_resumes_after_table_compaction(spark, tmp_path):
    store = TableStore(spark)
    for i, tables in enumerate(make_micro_batches(3)):
        if i == 2:
            before, after = compact_table(store, "fact_nps_response").collect()
            assert after.files < before.files and after.rows == before.rows
        source = extracts.write(tables, tmp_path, f"part-{i}")
        result_df = jobs.stream_nps_fact_load(spark, source, store.folder)
    assert_matches_sql(
        result_df, plain_sql.load_statement("stream_nps_fact_load"), source
    )


def test_stream_rejects_existing_totals_without_checkpoint(spark, clean_dir, tmp_path):
    jobs.stream_sales_daily(spark, clean_dir, str(tmp_path / "original"))
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    with pytest.raises(StreamConflict, match="checkpoint"):
        jobs.stream_sales_daily(spark, clean_dir, str(tmp_path / "restored"))


def test_stream_rejects_fact_table_written_by_batch_job(spark, clean_dir, tmp_path):
    fact_nps_response(spark, clean_dir, str(tmp_path))
    with pytest.raises(StreamConflict, match="not written by this stream"):
        jobs.stream_nps_fact_load(spark, clean_dir, str(tmp_path))


def test_stream_reprocesses_source_after_store_rebuild(spark, clean_dir):
    store = TableStore(spark)
    original_rows = jobs.stream_sales_daily(spark, clean_dir, store.folder).collect()
    with store.commit(from_scratch=True):
        pass
    assert original_rows
    assert_same_rows(
        jobs.stream_sales_daily(spark, clean_dir, store.folder).collect(), original_rows
    )


def test_stream_preserves_session_config_and_leaves_no_active_queries(spark, clean_dir):
    original_conf = spark.conf.getAll
    jobs.stream_sales_daily(spark, clean_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active
