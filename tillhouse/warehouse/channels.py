"""Build the channel dimension from a source table, for retailers whose channels aren't defined only in settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.numbering import with_catalog_row_numbers
from tillhouse.schema import CHANNELS
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.coherence import (
    CHANNEL_IDS_KEY,
    KeyConflict,
    unpublish_stale_tables,
)

CHANNEL_DQ_TABLE = "dq_channel"
_MAX_CHANNELS = 10_000


def publish_channels(extract: Extract, store: TableStore) -> DataFrame:
    """Publish dim_channel from the extract's `channel` table, and its two data quality results as dq_channel.

    Returns the dimension with id_repeated and code_repeated, which flag ids and codes duplicated in the source.
    Null codes count as one value. Records are deduplicated by id, keeping the first by code and name; those with a
    null id are dropped and violate pk:channel. Tables whose channel keys would change are unpublished.
    """
    records = materialize(
        extract.delivered(CHANNELS.name).groupBy(*CHANNELS.columns).count(), "channels"
    )
    ids = records.groupBy("channel_id").agg(
        F.min(F.struct("code", "name")).alias("own"), F.sum("count").alias("count")
    )
    codes = records.groupBy(F.struct("code").alias("spelling")).agg(
        (F.sum("count") > 1).alias("code_repeated")
    )
    members = ids.filter("channel_id IS NOT NULL").selectExpr(
        "channel_id", "own.*", "count > 1 AS id_repeated"
    )
    flagged = members.withColumn("spelling", F.struct("code")).join(codes, "spelling")
    channels = with_catalog_row_numbers(flagged, ["channel_id"], "channel_key")

    pk_violations = ids.selectExpr(
        "'pk:channel' AS rule",
        "count_if(count > 1 OR channel_id IS NULL) AS violations",
    )
    violations = pk_violations.union(
        codes.selectExpr("'unique:channel.code'", "count_if(code_repeated)")
    )
    before = store.snapshot()
    with store.commit() as commit:
        stored = commit.write(
            "dim_channel", channels.select("channel_key", *CHANNELS.columns)
        )
        sorted_rows = stored.orderBy("channel_key").take(_MAX_CHANNELS + 1)
        if len(sorted_rows) > _MAX_CHANNELS:
            raise KeyConflict(f"the channel table has more than {_MAX_CHANNELS} ids")
        commit.notes[CHANNEL_IDS_KEY] = [row.channel_id for row in sorted_rows]
        commit.write(
            CHANNEL_DQ_TABLE, violations.withColumn("passed", F.col("violations") == 0)
        )
        unpublish_stale_tables(before, commit, ["dim_channel"])
    return channels.select(
        "channel_key", *CHANNELS.columns, "id_repeated", "code_repeated"
    )
