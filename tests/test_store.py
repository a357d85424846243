from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import IterationTable, materialize, get_checkpoint_dir
from tillhouse.sources.store import MAX_FOLDERS_PER_PARTITION, NotPublished, TableStore

TENS = "int(id div 10)"


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a folder with spaces"))


def test_failed_commit_publishes_no_tables(spark, store):
    store.write("first", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.commit() as commit:
        commit.write("first", spark.range(5))
        commit.write("second", spark.range(1 // 0))
    assert list(store.snapshot().tables) == ["first"]
    assert ids(store.read("first")) == [0, 1]


def test_readers_have_snapshot_isolation(spark, store):
    original_df = store.write("numbers", spark.range(2))
    store.write("numbers", original_df.selectExpr("id + 10 AS id"))
    assert (ids(original_df), ids(store.read("numbers"))) == ([0, 1], [10, 11])


def test_commit_from_scratch_drops_existing_tables(spark, store):
    store.write("old", spark.range(1))
    with store.commit(from_scratch=True) as commit:
        commit.write("new", spark.range(1))
    with pytest.raises(NotPublished):
        store.read("old")
    assert [Path(folder).parent.name for folder in store.superseded_folders()] == [
        "old"
    ]


def test_stale_commit_fails_after_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.commit() as stale_commit:
        stale_commit.write("numbers", spark.range(1))
        store.write("numbers", spark.range(3))
    assert ids(store.read("numbers")) == [0, 1, 2]


def test_partition_overwrite_can_empty_partition_and_preserves_other_files(
    spark, store
):
    store.write("numbers", spark.range(8, 22), F.expr(TENS))
    unchanged_files = set(store.snapshot().read("numbers", [0]).inputFiles())
    with store.commit() as commit:
        with pytest.raises(ValueError):
            commit.replace_parts("numbers", spark.range(1), F.expr(TENS), [1])
        commit.replace_parts("numbers", spark.range(29, 31), F.expr(TENS), [1, 2, 3])
    assert ids(store.read("numbers")) == [8, 9, 29, 30]
    assert unchanged_files < set(store.read("numbers").inputFiles())


def test_empty_table_preserves_schema(spark, store):
    stored_df = store.write(
        "nothing", spark.range(0).selectExpr("id", "'a' AS text"), F.expr(TENS)
    )
    assert (stored_df.dtypes, stored_df.collect()) == (
        [("id", "bigint"), ("text", "string")],
        [],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    root_dir = urlparse(get_checkpoint_dir(spark)).path
    assert all(
        urlparse(file).path.startswith(root_dir)
        for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_table_deletes_previous_iteration_files(spark):
    table = IterationTable("test")
    first_df = table.save(spark.range(3))
    second_df = table.save(first_df.selectExpr("id + 1 AS id"))
    assert ids(second_df) == [1, 2, 3]
    assert not any(Path(urlparse(file).path).exists() for file in first_df.inputFiles())


def test_concurrent_actions_inherit_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert (
            run_concurrently(
                spark, lambda _: context.getLocalProperty("spark.jobGroup.id"), range(3)
            )
            == ["nightly"] * 3
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_repeated_appends_keep_folder_count_bounded(spark, store):
    for i in range(50):
        with store.commit() as commit:
            commit.append("numbers", spark.range(i, i + 1, numPartitions=1))
        assert len(commit.parts("numbers")["all"]) <= MAX_FOLDERS_PER_PARTITION
        assert TableStore(spark, store.folder).snapshot().version == i + 1
    assert ids(store.read("numbers")) == list(range(50))
