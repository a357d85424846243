"""Read source tables as streams and apply each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schema import SOURCES
from tillhouse.sources import files
from tillhouse.sources.store import Commit, TableStore, stream_progress_key

# State grows with the number of ids seen, so keep it on disk and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = Lock()


class StreamConflict(Exception):
    """Raised when starting a stream could write duplicate rows to an existing table."""


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings. Without an `interval` (e.g. "5 minutes"), process all available data and stop."""

    interval: str | None = None
    max_bytes_per_batch: int = 256 << 30


def read_stream(
    spark: SparkSession, source_dir: str, table: str, trigger: Pace
) -> DataFrame:
    """Read `<table>.parquet` as a file stream with its declared schema."""
    reader = spark.readStream.schema(SOURCES[table].ddl).option(
        "maxBytesPerTrigger", trigger.max_bytes_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # A glob pattern allows the path to be either a single file or a folder.
    return reader.parquet(f"{source_dir}/{{{table}.parquet}}")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    Duplicates can arrive arbitrarily late and late rows must still count, so no watermark can be used. Streaming
    `dropDuplicates` would send all duplicates of a row to one task. An aggregation collapses them before the
    shuffle: it emits the rows updated by a batch, and a row is new if it appeared in no earlier batch.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    apply_batch: Callable[[DataFrame, Commit], None],
    trigger: Pace,
) -> StreamingQuery:
    """Start or resume the stream that maintains `table`, checkpointing to the store's folder.

    Each batch id is committed in the same manifest as the batch's changes. This makes writes idempotent: a
    batch that Spark replays after a restart is skipped if it was already committed.
    """
    progress_key = stream_progress_key(table)
    checkpoint = _resolve_checkpoint(store, table, progress_key)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a skipped batch must be fully evaluated, or its rows would be missing from the state store.
        batch_df.persist().count()
        try:
            if batch_id > store.snapshot().notes[progress_key]["last batch"]:
                with store.commit() as commit:
                    apply_batch(batch_df, commit)
                    commit.notes[progress_key]["last batch"] = batch_id
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(store.spark, _ROCKSDB_STATE_CONF):
        return writer.start()


def _resolve_checkpoint(store: TableStore, table: str, progress_key: str) -> str:
    """Look up or register a table's checkpoint path, ensuring that table and checkpoint are only used together."""
    snapshot = store.snapshot()
    if progress_key not in snapshot.notes:
        if table in snapshot:
            raise StreamConflict(
                f"{table} was not written by this stream; choose another output folder"
            )
        with store.commit() as snapshot:
            snapshot.notes[progress_key] = {
                "checkpoint": f"checkpoints/{table}-v{snapshot.version}",
                "last batch": -1,
            }
    checkpoint = f"{store.folder}/{snapshot.notes[progress_key]['checkpoint']}"
    if table in snapshot and not files.exists(store.spark, checkpoint):
        raise StreamConflict(
            f"the checkpoint of {table} is missing; start again in another output folder"
        )
    return checkpoint


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys, so that a stream copies them on startup."""
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
