from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.faults import SimulatedCrash, stopped_at_publication
from tillhouse.sources.store import Commit, TableStore
from tillhouse.warehouse.compaction import CompactionError, compact_table


@pytest.fixture
def store(spark):
    """Return a store with a two-partition table of many small files, including nulls and duplicate rows."""
    store = TableStore(spark)
    for start_id in (0, 1000, 1000):
        df = spark.range(start_id, start_id + 1000, numPartitions=4)
        df = df.selectExpr("id", "if(id % 7 = 0, NULL, md5(string(id))) AS text")
        with store.commit() as commit:
            commit.append("notes", df, F.expr("id % 2"))
    return store


def test_compaction_preserves_rows_after_crash_and_is_idempotent(store):
    expected = store.read("notes").collect()
    with stopped_at_publication(published=False), pytest.raises(SimulatedCrash):
        compact_table(store, "notes")
    assert [
        (row.state, row.files, row.rows)
        for row in compact_table(store, "notes").collect()
    ] == [
        ("before", 24, 3000),
        ("after", 2, 3000),
    ]
    assert_same_rows(store.read("notes").collect(), expected)
    version = store.snapshot().version
    compact_table(store, "notes")
    assert store.snapshot().version == version


def test_compaction_splits_oversized_files(store):
    compact_table(store, "notes")
    compact_table(store, "notes", target_bytes=8000)
    sizes = [
        os.path.getsize(unquote(urlparse(file).path))
        for file in store.read("notes").inputFiles()
    ]
    assert len(sizes) > 2 and 2000 <= min(sizes) and max(sizes) <= 16_000


def test_compaction_is_not_published_when_rows_differ(store, monkeypatch):
    original_save = Commit._save
    monkeypatch.setattr(
        Commit,
        "_save",
        lambda commit, name, df, partition: original_save(
            commit, name, df.fillna(""), partition
        ),
    )
    with pytest.raises(CompactionError):
        compact_table(store, "notes")
    assert store.snapshot().version == 3
