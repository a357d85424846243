from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.comparison import assert_matches_sql, assert_same_rows
from tillhouse import plain_sql
from tillhouse.reconciliation import stored
from tillhouse.reconciliation.jobs import recon_key_coverage
from tillhouse.reporting import kpis
from tillhouse.reporting.jobs import kpi_product_rank_monthly, kpi_sales_daily
from tillhouse.settings import Settings
from tillhouse.sources.store import TableStore
from tillhouse.warehouse import jobs
from tillhouse.warehouse.facts import rejects_table


@pytest.mark.parametrize(
    "job, day",
    [(jobs.fact_order, "date_key"), (jobs.fact_shipment, "shipped_date_key")],
)
def test_fact_is_partitioned_by_month_and_matches_reference_sql(
    spark, awkward_dir, job, day
):
    store, name = TableStore(spark), job.__name__
    fact_df = job(spark, awkward_dir, store.folder)
    assert_matches_sql(fact_df, plain_sql.load_statement(name), awkward_dir)
    may_rows = (
        store.snapshot().read(name, [202405]).filter(f"{day} IS NOT NULL").collect()
    )
    assert may_rows and not store.read(rejects_table(name)).isEmpty()
    assert_same_rows(
        may_rows, fact_df.filter(F.col(day).between(20240501, 20240531)).collect()
    )


def test_unpartitioned_fact_matches_reference_sql(spark, awkward_dir):
    fact_df = jobs.fact_payment(
        spark, awkward_dir, settings=Settings(store_facts_by_month=False)
    )
    assert_matches_sql(fact_df, plain_sql.load_statement("fact_payment"), awkward_dir)
