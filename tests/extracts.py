"""Small source extracts for tests. All people, addresses, references and comments are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import INPUT_TABLES, MONEY, ORDER_CHANGES, SOURCES, TIME

Tables = dict[str, list[dict]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    MONEY: pa.decimal128(12, 2),
    TIME: pa.timestamp("us"),
}


def _to_arrow_table(columns: dict[str, str], rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from rows. Timestamps and monetary amounts may be passed as strings."""

    def cast_value(value: object, dtype: str) -> object:
        if dtype == TIME and isinstance(value, str):
            return datetime.fromisoformat(value)
        return Decimal(value) if dtype == MONEY and value is not None else value

    return pa.table(
        {
            name: pa.array(
                [cast_value(row.get(name), dtype) for row in rows], _ARROW_TYPES[dtype]
            )
            for name, dtype in columns.items()
        }
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(columns, [dict(zip(columns, row)) for row in rows]),
        _to_ddl(columns),
    )


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def write(tables: Tables, source_dir: Path, file_name: str = "part-0") -> str:
    """Append one Parquet file to each table in `source_dir`. Omitted tables are empty and omitted columns are null."""
    for name, table in (SOURCES | {ORDER_CHANGES.name: ORDER_CHANGES}).items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(dict(table.columns), tables.get(name, [])),
            table_dir / ".arriving",
        )
        (table_dir / ".arriving").rename(table_dir / f"{file_name}.parquet")
    return str(source_dir)


def make_records(table: str, *rows: Sequence) -> list[dict]:
    return [dict(zip(INPUT_TABLES[table].columns, row, strict=True)) for row in rows]


def make_clean_extract() -> Tables:
    """Build an extract that passes all quality rules: a delivered online order, an in-store sale, an unpaid order."""
    created_at = "2023-06-01 09:00:00"
    return {
        "province": make_records("province", (1, "North", "N"), (4, "South", "S")),
        "product_category": make_records(
            "product_category", (1, "Kitchen", None), (2, "Mugs", 1)
        ),
        "product": make_records(
            "product",
            (10, "MUG-1", "Plain mug", 2, "100", "A", created_at),
            (20, "MUG-2", "Tall mug", 2, "200", "A", created_at),
        ),
        "store": make_records("store", (7, "South shop", 5)),
        "customer_account": make_records(
            "customer_account",
            (100, "ana@example.com", "Ana", "Uno", None, "A", created_at),
            (200, "ben@example.com", "Ben", "Dos", "0123", "A", created_at),
        ),
        "address": make_records(
            "address",
            (5, "Shop Street 1", None, "Mirtazo", 4, "0100", "AR", created_at),
            (2001, "Home Road 2", None, "Velmurra", 1, "0200", "AR", created_at),
        ),
        "sales_order": make_records(
            "sales_order",
            (
                1,
                100,
                1,
                None,
                "2024-02-05 11:00:00",
                2001,
                2001,
                "FULFILLED",
                "ARS",
                "300",
                "63",
                "1200",
                "1563",
            ),
            (
                2,
                200,
                2,
                7,
                "2024-03-06 12:00:00",
                None,
                5,
                "FULFILLED",
                "ARS",
                "400",
                "84",
                "0",
                "484",
            ),
            (
                3,
                100,
                1,
                None,
                "2024-03-07 20:00:00",
                2001,
                2001,
                "CREATED",
                "ARS",
                "100",
                "21",
                "0",
                "121",
            ),
        ),
        "sales_order_item": make_records(
            "sales_order_item",
            (11, 1, 10, 1, "100", "0", "100"),
            (12, 1, 20, 1, "200", "0", "200"),
            (21, 2, 20, 2, "200", "0", "400"),
            (31, 3, 10, 1, "100", "0", "100"),
        ),
        "payment": make_records(
            "payment",
            (1, 1, "CARD", "PAID", "1563", "2024-02-05 11:01:00", "TX1"),
            (2, 2, "CASH", "PAID", "484", "2024-03-06 12:05:00", None),
            (3, 3, "CARD", "PENDING", "121", None, None),
        ),
        "shipment": make_records(
            "shipment",
            (
                1,
                1,
                "Post",
                "PK1",
                "DELIVERED",
                "2024-02-05 16:00:00",
                "2024-02-07 10:00:00",
            ),
        ),
        "web_session": make_records(
            "web_session",
            (1, 100, "2024-02-05 10:50:00", "2024-02-05 11:00:00", "ads", "mobile"),
            (2, 100, "2024-03-07 19:00:00", None, "direct", "desktop"),
            (3, None, "2024-03-07 08:00:00", "2024-03-07 08:01:00", "direct", "mobile"),
            (
                4,
                None,
                "2024-04-01 08:00:00",
                "2024-04-01 08:00:00",
                "organic",
                "tablet",
            ),
        ),
        "nps_response": make_records(
            "nps_response",
            (1, 100, 1, 10, "Lovely", "2024-02-14 10:30:00"),
            (2, 200, 2, 3, None, "2024-03-07 10:30:00"),
            (3, None, 1, 9, None, "2024-03-08 10:30:00"),
        ),
    }


# Timestamps on and around every rule boundary, plus two that fall in a DST gap or overlap in some time zones.
_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:59:59",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00:00",
        "2024-02-29 12:59:59",
        "2024-03-10 02:30:00",
        "2024-04-29 13:00:00",
        "2024-04-30 20:59:59",
        "2024-05-01 10:00:00",
        "2024-05-13 00:00:00",
        "2024-05-15 23:59:59.5",
        "2024-06-06 09:59:59",
        "2024-06-16 21:00:00",
        "2024-08-11 15:00:00",
        "2024-08-31 12:00:00",
        "2024-10-22 11:00:00",
        "2024-11-03 01:30:00",
        "2024-11-05 18:00:00",
        "2024-11-16 18:00:00",
        "2024-12-01 18:00:00",
        "2024-12-24 12:00:00",
        "2024-12-31 23:59:59",
        "2025-01-01 00:00:00",
        "2025-01-14 14:00:00",
        "2025-01-31 23:59:59",
        "2025-04-03 23:59:59",
        "2025-05-12 12:00:00",
        "2025-06-02 23:59:59",
        "2025-06-10 23:59:59",
        "2025-06-30 23:58:59",
        "2025-06-30 23:59:59",
        "2025-07-02 23:59:59",
        "2025-07-03 00:00:00",
        "2025-09-26 12:00:00",
        "2025-09-30 23:59:59",
        "2025-09-30 23:59:59.000001",
        "2025-10-01 00:00:00",
        "2052-03-04 11:20:00",
    )
]
_DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (-1, 0, 0.000001, 300, 301, 86400, 259200, 259201, 4_000_000)
]
_AMOUNTS = [
    "0",
    "0.01",
    "0.50",
    "-7.50",
    "100",
    "100.01",
    "100.02",
    "121",
    "1200",
    "44999.99",
    "45000",
]
_TEXTS = [
    "",
    " ",
    "NULL",
    "plain",
    "Plain",
    'say "hi", twice',
    "back\\",
    "two\nlines",
    "dos\r\nlíneas",
    "🙂",
    "�",
]


def make_edge_case_extract(seed: int = 1) -> Tables:
    """Generate an extract from boundary values, with nulls, orphaned foreign keys, skewed keys and many duplicates."""
    rng = random.Random(seed)

    def pick_or_null(*values: object) -> object:
        return None if rng.random() < 0.07 else rng.choice(values)

    def pick_skewed_key(ids: Sequence[int]) -> int | None:
        return ids[0] if rng.random() < 0.3 else pick_or_null(*ids, 999_999)

    def add_random_delay(timestamp: datetime | None) -> datetime | None:
        return (
            pick_or_null(*_TIMESTAMPS)
            if timestamp is None
            else pick_or_null(*(timestamp + delay for delay in _DELAYS))
        )

    def make_table(
        name: str, rows: Iterable[Sequence], add_duplicates: bool = True
    ) -> list[dict]:
        records = make_records(name, *rows)
        if add_duplicates:
            records += rng.choices(records, k=len(records) // 10) + [records[0]] * (
                len(records) // 2
            )
        rng.shuffle(records)
        return records

    customer_ids = [2**40, -5, 0, *range(100, 140)]
    address_ids = [1001, 5, 6, 1000, *range(2000, 2150)]
    product_ids = list(range(10, 22))
    order_ids = [2**35, *range(-3, 300)]
    order_times = {order_id: pick_or_null(*_TIMESTAMPS) for order_id in order_ids} | {
        order_ids[0]: datetime(2024, 5, 14, 12)
    }
    statuses = (
        "PAID",
        "PAID",
        "FULFILLED",
        "FULFILLED",
        "FULFILLED",
        "CREATED",
        "CANCELLED",
        "REFUNDED",
        "paid",
    )

    def make_order(order_id: int) -> tuple:
        is_hot_key = order_id == order_ids[0]
        return (
            order_id,
            pick_skewed_key(customer_ids[:-8]),
            1 if is_hot_key else pick_or_null(1, 1, 1, 2, 2, 3),
            pick_or_null(None, None, 1, 1, 2, 3, 4, 9),
            order_times[order_id],
            pick_or_null(None, None, pick_skewed_key(address_ids), 999_998),
            pick_or_null(
                5, pick_skewed_key(address_ids), pick_skewed_key(address_ids), 999_999
            ),
            "PAID" if is_hot_key else pick_or_null(*statuses),
            pick_or_null("ARS", "ARS", "ars"),
            pick_or_null(*_AMOUNTS),
            pick_or_null("21", "21.01", "21.02", "0.11", "-1.58"),
            pick_or_null("0", "0", "1200", "1500", "1800"),
            pick_or_null(*_AMOUNTS),
        )

    def make_order_item(item_id: int) -> tuple:
        return (
            item_id,
            pick_skewed_key(order_ids),
            pick_skewed_key(product_ids),
            pick_or_null(1, 1, 1, 2, 0, -1, 2**31 - 1),
            pick_or_null("100", "0.03"),
            pick_or_null("0", "0", "0.01", "5"),
            pick_or_null(*_AMOUNTS),
        )

    def make_payment(payment_id: int) -> tuple:
        order_id = pick_skewed_key(order_ids + [999_999] * 9)
        return (
            payment_id,
            order_id,
            pick_or_null("CASH", "CARD", "TRANSFER", "GATEWAY", "card"),
            pick_or_null("PAID", "PAID", "PENDING", "FAILED", "REFUNDED", "PAID "),
            pick_or_null(*_AMOUNTS),
            add_random_delay(order_times.get(order_id)),
            pick_or_null("", "TX"),
        )

    def make_shipment(shipment_id: int) -> tuple:
        order_id = pick_skewed_key(order_ids + [999_999] * 9)
        shipped_at = add_random_delay(order_times.get(order_id))
        status = pick_or_null(
            "READY", "SHIPPED", "DELIVERED", "DELIVERED", "CANCELLED", "lost"
        )
        return (
            shipment_id,
            order_id,
            pick_or_null("Post", "post ", "Riders"),
            pick_or_null("", "PK"),
            status,
            shipped_at,
            add_random_delay(shipped_at),
        )

    def make_web_session(session_id: int) -> tuple:
        started_at = pick_or_null(
            *(timestamp - delay for timestamp in _TIMESTAMPS for delay in _DELAYS)
        )
        customer_id = pick_or_null(
            None, None, pick_skewed_key(customer_ids), pick_skewed_key(customer_ids)
        )
        return (
            session_id,
            customer_id,
            started_at,
            add_random_delay(started_at),
            pick_or_null(*_TEXTS),
            "tv",
        )

    def make_nps_response(nps_id: int) -> tuple:
        scores = (-1, 0, 6, 7, 8, 9, 10, 11)
        return (
            nps_id,
            pick_skewed_key(customer_ids),
            pick_or_null(1, 1, 2, 2, 0),
            pick_or_null(*scores),
            pick_or_null(*_TEXTS),
            pick_or_null(*_TIMESTAMPS),
        )

    def make_customer(customer_id: int) -> tuple:
        email = pick_or_null(
            "",
            "a@example.com",
            "A@example.com",
            "ñ@example.com",
            f"{customer_id}@example.com",
        )
        return (
            customer_id,
            email,
            pick_or_null(*_TEXTS),
            pick_or_null(*_TEXTS),
            pick_or_null("007"),
            pick_or_null("A", "I", "I", "a"),
            pick_or_null(*_TIMESTAMPS),
        )

    def make_address(address_id: int) -> tuple:
        city = pick_or_null("Velmurra", "velmurra", "Mirtazo", "Elsewhere")
        province_ids = (1, 1, 2, 3, 5, 8, 9, 77)
        return (
            address_id,
            "x",
            pick_or_null(*_TEXTS),
            city,
            pick_or_null(*province_ids),
            "0042",
            pick_or_null("AR", "UY"),
            pick_or_null(*_TIMESTAMPS),
        )

    def make_product(product_id: int) -> tuple:
        name = rng.choice(["mug", "mug", "Mug", "ñ", "\U0001f600", "ａ"])
        category_id = (1, 2, 3, 4, 5, 6, 8, 9, 404, None)[product_id % 10]
        price = ("100", "0.03", "0.10", None)[product_id % 4]
        return (
            product_id,
            f"SKU-{product_id // 2}",
            name,
            category_id,
            price,
            "AIx"[product_id % 3],
            None,
        )

    provinces = [
        (1, "One", "A"),
        (2, "Twin", "B"),
        (3, "Twin", "B"),
        (5, "twin", None),
        (8, None, ""),
        (9, None, "C"),
    ]
    categories = [
        (1, None),
        (2, 1),
        (3, 2),
        (4, 404),
        (5, 5),
        (6, 7),
        (7, 8),
        (8, 6),
        (9, 8),
    ]
    return {
        "province": make_table("province", provinces, add_duplicates=False),
        "product_category": make_table(
            "product_category",
            (
                (category_id, pick_or_null("a", "b"), parent_id)
                for category_id, parent_id in categories
            ),
            add_duplicates=False,
        ),
        "product": make_table(
            "product", map(make_product, product_ids), add_duplicates=False
        ),
        "store": make_table(
            "store",
            [(1, "A", 5), (2, None, 6), (3, "C", None), (4, "D", 999_999)],
            add_duplicates=False,
        ),
        "customer_account": make_table(
            "customer_account", map(make_customer, customer_ids)
        ),
        "address": make_table("address", map(make_address, address_ids)),
        "sales_order": make_table("sales_order", map(make_order, order_ids)),
        "sales_order_item": make_table(
            "sales_order_item", map(make_order_item, range(700))
        ),
        "payment": make_table("payment", map(make_payment, range(500))),
        "shipment": make_table("shipment", map(make_shipment, range(300))),
        "web_session": make_table(
            "web_session", map(make_web_session, range(-70, 900))
        ),
        "nps_response": make_table("nps_response", map(make_nps_response, range(200))),
    }


def make_edge_case_changes() -> Tables:
    """Generate CDC events for the edge-case orders.

    Covers late and duplicate events, tied and null timestamps, deletes, re-inserts and new orders.
    """
    rng = random.Random(2)
    orders = [
        order
        for order in make_edge_case_extract(seed=2)["sales_order"]
        if order["order_id"] % 3
    ]
    changes = [
        rng.choice(orders)
        | {
            "change_id": change_id,
            "batch_no": rng.choice((1, 2)),
            "changed_at": rng.choice(
                (None, "2025-10-01 09:00:00", "2025-10-02 09:00:00")
            ),
            "operation": rng.choice(
                ("INSERT", "UPDATE", "UPDATE", "DELETE", "delete", None)
            ),
        }
        | (
            {"order_id": rng.choice((999_999, *range(400, 420)))}
            if rng.random() < 0.15
            else {}
        )
        for change_id in rng.sample(range(1000), 300)
    ]
    return {
        ORDER_CHANGES.name: changes
        + [change | {"batch_no": 2} for change in changes[:30]]
    }
