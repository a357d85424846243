"""Materialize intermediate tables on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder under the checkpoint directory that is deleted on application exit."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark), f"tillhouse-{label}")


def write_and_reopen(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new path and read it back, truncating its lineage and giving Spark size statistics."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table so that several steps can read it without recomputation."""
    return write_and_reopen(
        df, f"{create_scratch_folder(df.sparkSession, label).path}/rows"
    )


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the block exits."""
    folder = create_scratch_folder(df.sparkSession, label)
    try:
        yield write_and_reopen(df, f"{folder.path}/rows")
    finally:
        folder.remove()


class IterationTable:
    """The working table of an iterative job. Saving an iteration deletes the previous iteration's files."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._folder: TemporaryFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, create_scratch_folder(
            df.sparkSession, self._label
        )
        saved_df = write_and_reopen(df, f"{self._folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        return saved_df
