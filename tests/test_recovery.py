"""Check that jobs return the same rows when stages are recomputed mid-run."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql
from tests.faults import losing_shuffle_output
from tillhouse import plain_sql
from tillhouse.analytics.jobs import sales_by_traffic_source, shared_address_clusters
from tillhouse.streaming.jobs import stream_sales_daily
from tillhouse.warehouse.jobs import fact_order


@pytest.mark.parametrize(
    "job",
    [fact_order, sales_by_traffic_source, shared_address_clusters, stream_sales_daily],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, no_broadcast, awkward_dir, job
):
    with losing_shuffle_output(spark):
        assert_matches_sql(
            job(spark, awkward_dir), plain_sql.load_statement(job.__name__), awkward_dir
        )
