"""Test the business rules against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests import extracts
from tests.comparison import assert_same_rows
from tillhouse.rules import jobs

HOME, SHOP = 2001, 5
ONLINE = {"channel_id": 1, "shipping_address_id": HOME}
IN_STORE = {"channel_id": 2, "store_id": 7}


def with_sequential_ids(id_column, rows):
    return [{id_column: i, "order_id": i} | row for i, row in enumerate(rows)]


def test_pricing_applies_promotions_thresholds_and_shipping_rates(spark, tmp_path):
    hot_sale = "2024-05-15 23:59:59"
    black_friday = "2024-11-29"
    regular_day = "2024-05-16"
    cases = [
        # Input: order, quantity (unit price 100.10, recorded discount 1). Expected: discount, subtotal, tax, fee, total.
        (ONLINE | {"order_date": regular_day}, 1, "1.00 99.10 20.81 1200 1319.91"),
        (ONLINE | {"order_date": hot_sale}, 1, "20.02 80.08 16.82 0 96.90"),
        (ONLINE | {"order_date": black_friday}, 1, "15.02 85.08 17.87 1200 1302.95"),
        (
            IN_STORE | {"order_date": hot_sale, "shipping_address_id": HOME},
            1,
            "1.00 99.10 20.81 1200 1319.91",
        ),
        (
            IN_STORE | {"order_date": regular_day, "shipping_address_id": SHOP},
            1,
            "1.00 99.10 20.81 0 119.91",
        ),
        (
            ONLINE | {"order_date": regular_day, "shipping_address_id": SHOP},
            1,
            "1.00 99.10 20.81 1800 1919.91",
        ),
        (ONLINE | {"order_date": regular_day}, 450, "1.00 45044.00 9459.24 0 54503.24"),
    ]
    line_items = [
        {"product_id": 10, "quantity": quantity, "discount_amount": "1"}
        for _, quantity, _ in cases
    ]
    tables = extracts.make_clean_extract() | {
        "product": [{"product_id": 10, "list_price": "100.10"}],
        "sales_order": with_sequential_ids(
            "order_id", [order for order, _, _ in cases]
        ),
        "sales_order_item": with_sequential_ids("order_item_id", line_items),
    }
    expected = [
        (order_id, *map(Decimal, amounts.split()))
        for order_id, (_, _, amounts) in enumerate(cases)
    ]
    assert_same_rows(
        jobs.price_orders(spark, extracts.write(tables, tmp_path)).collect(), expected
    )


def test_dispatch_moves_to_next_business_day_after_cutoff(spark, tmp_path):
    cases = {
        "2024-04-30 12:59:59": date(2024, 4, 30),
        "2024-04-30 13:00:00": date(2024, 5, 2),
        "2024-05-01 08:00:00": date(2024, 5, 2),
        "2024-05-03 18:00:00": date(2024, 5, 6),
        "2026-01-01 08:00:00": date(2026, 1, 1),
    }
    source = extracts.write(
        {
            "payment": with_sequential_ids(
                "payment_id", [{"paid_at": ts} for ts in cases]
            )
        },
        tmp_path,
    )
    actual = jobs.expected_dispatch_date(spark, source).collect()
    assert {str(row.paid_at): row.dispatch_date for row in actual} == cases


def test_delivery_windows_depend_on_route_season_and_holidays(spark, tmp_path):
    cases = [
        # To a city near the depot: 1 to 2 business days, over a weekend.
        (ONLINE, "2024-02-09", date(2024, 2, 12), date(2024, 2, 13)),
        # The same route before Christmas: 2 to 4 business days, skipping the holiday.
        (ONLINE, "2024-12-23", date(2024, 12, 26), date(2024, 12, 30)),
        # From a store to another province during carrier delays: 4 to 9 business days.
        (
            IN_STORE | {"shipping_address_id": HOME},
            "2024-07-01",
            date(2024, 7, 5),
            date(2024, 7, 12),
        ),
        # To an unknown address: 3 to 5 business days.
        (
            {"channel_id": 1, "shipping_address_id": 404},
            "2024-02-05",
            date(2024, 2, 8),
            date(2024, 2, 12),
        ),
    ]
    tables = extracts.make_clean_extract() | {
        "sales_order": with_sequential_ids("order_id", [case[0] for case in cases]),
        "shipment": with_sequential_ids(
            "shipment_id", [{"shipped_at": case[1]} for case in cases]
        ),
    }
    result_df = jobs.expected_delivery_window(spark, extracts.write(tables, tmp_path))
    assert_same_rows(
        result_df.collect(), [(i, *case[2:]) for i, case in enumerate(cases)]
    )


def test_survey_is_scheduled_week_after_delivery_or_day_after_in_store_sale(
    spark, clean_dir
):
    expected = [
        (1, 100, 1, datetime(2024, 2, 14, 10)),
        (2, 200, 2, datetime(2024, 3, 7, 10)),
    ]
    assert_same_rows(jobs.survey_schedule(spark, clean_dir).collect(), expected)
