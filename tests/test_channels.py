from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows
from tillhouse import Extract, TableStore
from tillhouse.warehouse.channels import CHANNEL_DQ_TABLE, publish_channels
from tillhouse.warehouse.coherence import KeyConflict
from tillhouse.warehouse.jobs import fact_nps_response


def write_channel_extract(spark, extract_dir, csv_rows: str) -> Extract:
    extract_dir.mkdir()
    (extract_dir / "channel.csv").write_text(
        f"channel_id,code,name\n{csv_rows}", encoding="utf-8"
    )
    return Extract.open(spark, str(extract_dir))


def test_duplicate_ids_and_codes_are_flagged_and_reported(spark, tmp_path):
    store = TableStore(spark)
    csv_rows = (
        '9,,\n2,SHOP,"Físicas, all"\n1,WEB,Online\n1,WEB,Online\n7,,\n5,shop,Other\n'
    )
    assert_same_rows(
        publish_channels(
            write_channel_extract(spark, tmp_path / "file", csv_rows), store
        ).collect(),
        [
            (1, 1, "WEB", "Online", True, True),
            (2, 2, "SHOP", "Físicas, all", False, False),
            (3, 5, "shop", "Other", False, False),
            (4, 7, None, None, False, True),
            (5, 9, None, None, False, True),
        ],
    )
    assert store.read("dim_channel").columns == [
        "channel_key",
        "channel_id",
        "code",
        "name",
    ]
    assert_same_rows(
        store.read(CHANNEL_DQ_TABLE).collect(),
        [("pk:channel", 1, False), ("unique:channel.code", 2, False)],
    )


def test_changed_channel_surrogate_keys_invalidate_dependent_facts(
    spark, clean_dir, tmp_path
):
    store = TableStore(spark)
    fact_nps_response(spark, clean_dir, store.folder)
    publish_channels(
        write_channel_extract(spark, tmp_path / "added", "1,A,a\n2,B,b\n3,C,c\n"), store
    )
    assert "fact_nps_response" in store.snapshot() and all(
        row.passed for row in store.read(CHANNEL_DQ_TABLE).collect()
    )

    publish_channels(
        write_channel_extract(spark, tmp_path / "shifted", "0,C,c\n1,A,a\n2,B,b\n"),
        store,
    )
    assert "fact_nps_response" not in store.snapshot()
    with pytest.raises(KeyConflict):
        fact_nps_response(spark, clean_dir, store.folder)
