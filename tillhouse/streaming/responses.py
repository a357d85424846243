"""Streaming load of NPS responses, using the same rules as the batch load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import union_by_name
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Commit, Snapshot, TableStore
from tillhouse.streaming.runner import Pace, deduplicate_stream, start
from tillhouse.warehouse import facts
from tillhouse.warehouse.coherence import check_channels
from tillhouse.warehouse.loading import (
    missing_dimensions,
    publish_tables,
    stored_dimensions,
)
from tillhouse.warehouse.star import Star

FACT_TABLE = "fact_nps_response"


def start_response_load(
    responses_df: DataFrame,
    static_extract: Extract,
    store: TableStore,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Start a stream that appends each new response to the fact table, or to its rejects table with a reason.

    Keys are looked up in the stored dimensions, so they are stable across restarts. Any missing dimensions
    are built first.
    """
    check_channels(store.snapshot(), static_extract.settings)
    if dimensions := missing_dimensions(store.snapshot(), FACT_TABLE):
        publish_tables(static_extract, store, *dimensions)

    def append_responses(batch_df: DataFrame, commit: Commit) -> None:
        star = Star.over(
            static_extract.with_table("nps_response", batch_df),
            stored_dimensions(commit),
        )
        facts.load(star, FACT_TABLE, commit, append=True)

    return start(
        deduplicate_stream(responses_df), store, FACT_TABLE, append_responses, trigger
    )


def load_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each response's load outcome: 'loaded' with its dimension keys, or its rejection reason."""
    dimension_keys = ("customer_key", "channel_key", "date_key")
    loaded_df = snapshot.read(FACT_TABLE).selectExpr(
        "nps_id", "'loaded' AS outcome", *dimension_keys, "score"
    )
    rejected_df = snapshot.read(facts.rejects_table(FACT_TABLE)).selectExpr(
        "nps_id", "reason AS outcome", "source_row.score"
    )
    return union_by_name([loaded_df, rejected_df])
