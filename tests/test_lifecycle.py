from __future__ import annotations

from datetime import datetime

import pytest

from tests import extracts
from tillhouse.rules.lifecycle import status_as_of
from tillhouse.schema import TIME


@pytest.mark.parametrize(
    "day, expected",
    [
        (1, {}),
        (2, dict.fromkeys((1, 2, 3, 4), "CREATED PENDING None")),
        (
            3,
            {
                1: "PAID PAID READY",
                2: "FULFILLED PAID None",
                3: "CANCELLED FAILED None",
                4: "PAID PAID READY",
            },
        ),
        (4, {1: "PAID PAID SHIPPED", 4: "CANCELLED REFUNDED CANCELLED"}),
        (5, {1: "FULFILLED PAID DELIVERED"}),
        (6, {1: "REFUNDED REFUNDED DELIVERED"}),
    ],
)
def test_status_as_of_follows_order_lifecycle(spark, day, expected):
    event_days_by_order = {
        1: {"paid": 3, "shipped": 4, "delivered": 5, "refunded": 6},
        2: {"paid": 3},
        3: {"failed": 3},
        4: {"paid": 3, "cancelled": 4},
    }
    events = ("paid", "shipped", "delivered", "failed", "cancelled", "refunded")
    rows = [
        (
            order_id,
            datetime(2024, 1, 2),
            order_id != 2,
            *(days.get(event) and datetime(2024, 1, days[event]) for event in events),
        )
        for order_id, days in event_days_by_order.items()
    ]
    timestamp_cols = {f"{event}_at": TIME for event in events}
    timelines_df = extracts.create_dataframe(
        spark,
        rows,
        order_id="bigint",
        order_date=TIME,
        ships="boolean",
        **timestamp_cols,
    )
    actual = {
        row.order_id: row
        for row in status_as_of(timelines_df, datetime(2024, 1, day)).collect()
    }
    assert len(actual) == (4 if expected else 0)
    assert {
        order_id: " ".join(map(str, actual[order_id][1:4])) for order_id in expected
    } == expected
    assert all(
        timestamp is None or timestamp.day <= day
        for row in actual.values()
        for timestamp in row[4:]
    )
