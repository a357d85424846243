"""Schemas and constraints for the source and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

ID = "bigint"
COUNT = "bigint"
INT = "int"
TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(12,2)"
TOTAL = "decimal(22,2)"
RATIO = "double"

# Valid status and payment method codes from the order system.
ACCOUNT_STATUSES = ("A", "I")
ORDER_STATUSES = ("CREATED", "PAID", "CANCELLED", "FULFILLED", "REFUNDED")
PAYMENT_METHODS = ("CASH", "CARD", "TRANSFER", "GATEWAY")
PAYMENT_STATUSES = ("PENDING", "PAID", "FAILED", "REFUNDED")
SETTLED_PAYMENT_STATUSES = ("PAID", "REFUNDED")
SHIPMENT_STATUSES = ("READY", "SHIPPED", "DELIVERED", "CANCELLED")


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    The first `key_length` columns form the primary key. `references` maps a foreign key column to its parent
    table, `allowed` maps a column to its accepted values and `checks` maps a column to a SQL check constraint.
    """

    name: str
    columns: Mapping[str, str]
    key_length: int = 1
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(self.columns)[: self.key_length]

    @property
    def id(self) -> str:
        """The primary key column. Only valid for tables with a single-column key."""
        (column,) = self.key
        return column

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def only(self, *columns: str) -> Table:
        """Return the table definition projected to `columns`, which must start with the primary key."""
        selected = {name: self.columns[name] for name in columns}
        return Table(
            self.name,
            selected,
            self.key_length,
            tuple(name for name in self.required if name in selected),
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from `df` in order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


SOURCES = _index_by_name(
    Table("province", dict(province_id=ID, name=TEXT, code=TEXT), unique=("code",)),
    Table(
        "product_category",
        dict(category_id=ID, name=TEXT, parent_id=ID),
        references=dict(parent_id="product_category"),
    ),
    Table(
        "product",
        dict(
            product_id=ID,
            sku=TEXT,
            name=TEXT,
            category_id=ID,
            list_price=MONEY,
            status=TEXT,
            created_at=TIME,
        ),
        unique=("sku",),
        references=dict(category_id="product_category"),
        allowed=dict(status=ACCOUNT_STATUSES),
    ),
    Table(
        "store",
        dict(store_id=ID, name=TEXT, address_id=ID),
        references=dict(address_id="address"),
    ),
    Table(
        "customer_account",
        dict(
            customer_id=ID,
            email=TEXT,
            first_name=TEXT,
            last_name=TEXT,
            phone=TEXT,
            status=TEXT,
            created_at=TIME,
        ),
        unique=("email",),
        allowed=dict(status=ACCOUNT_STATUSES),
    ),
    Table(
        "address",
        dict(
            address_id=ID,
            line1=TEXT,
            line2=TEXT,
            city=TEXT,
            province_id=ID,
            postal_code=TEXT,
            country_code=TEXT,
            created_at=TIME,
        ),
        references=dict(province_id="province"),
        allowed=dict(country_code=("AR",)),
    ),
    Table(
        "sales_order",
        dict(
            order_id=ID,
            customer_id=ID,
            channel_id=INT,
            store_id=ID,
            order_date=TIME,
            billing_address_id=ID,
            shipping_address_id=ID,
            status=TEXT,
            currency_code=TEXT,
            subtotal=MONEY,
            tax_amount=MONEY,
            shipping_fee=MONEY,
            total_amount=MONEY,
        ),
        references=dict(
            customer_id="customer_account",
            channel_id="channel",
            store_id="store",
            billing_address_id="address",
            shipping_address_id="address",
        ),
        allowed=dict(status=ORDER_STATUSES, currency_code=("ARS",)),
    ),
    Table(
        "sales_order_item",
        dict(
            order_item_id=ID,
            order_id=ID,
            product_id=ID,
            quantity=INT,
            unit_price=MONEY,
            discount_amount=MONEY,
            line_total=MONEY,
        ),
        references=dict(order_id="sales_order", product_id="product"),
    ),
    Table(
        "payment",
        dict(
            payment_id=ID,
            order_id=ID,
            method=TEXT,
            status=TEXT,
            amount=MONEY,
            paid_at=TIME,
            transaction_ref=TEXT,
        ),
        references=dict(order_id="sales_order"),
        allowed=dict(method=PAYMENT_METHODS, status=PAYMENT_STATUSES),
    ),
    Table(
        "shipment",
        dict(
            shipment_id=ID,
            order_id=ID,
            carrier=TEXT,
            tracking_number=TEXT,
            status=TEXT,
            shipped_at=TIME,
            delivered_at=TIME,
        ),
        references=dict(order_id="sales_order"),
        allowed=dict(status=SHIPMENT_STATUSES),
    ),
    Table(
        "web_session",
        dict(
            session_id=ID,
            customer_id=ID,
            started_at=TIME,
            ended_at=TIME,
            source=TEXT,
            device=TEXT,
        ),
        references=dict(customer_id="customer_account"),
    ),
    Table(
        "nps_response",
        dict(
            nps_id=ID,
            customer_id=ID,
            channel_id=INT,
            score="smallint",
            comment=TEXT,
            responded_at=TIME,
        ),
        references=dict(customer_id="customer_account", channel_id="channel"),
    ),
)

# Input tables supplied separately from the extract. Each change record holds the full order header after the change.
ORDER_CHANGES = Table(
    "sales_order_change",
    dict(
        change_id=ID,
        batch_no=INT,
        changed_at=TIME,
        operation=TEXT,
        **SOURCES["sales_order"].columns,
    ),
)
CHANNELS = Table("channel", dict(channel_id=ID, code=TEXT, name=TEXT))
INPUT_TABLES = SOURCES | _index_by_name(ORDER_CHANGES, CHANNELS)

DIMENSIONS = _index_by_name(
    Table(
        "dim_product",
        dict(
            product_key=ID,
            product_id=ID,
            sku=TEXT,
            name=TEXT,
            category=TEXT,
            family=TEXT,
            list_price=MONEY,
        ),
        required=("product_key", "product_id", "sku", "name"),
        unique=("product_id",),
    ),
    Table(
        "dim_customer",
        dict(customer_key=ID, **SOURCES["customer_account"].columns),
        required=("customer_key", "customer_id"),
        unique=("customer_id",),
    ),
    Table(
        "dim_channel",
        dict(channel_key=ID, channel_id=INT, code=TEXT, name=TEXT),
        required=("channel_key", "channel_id"),
        unique=("channel_id",),
    ),
    Table(
        "dim_province",
        dict(province_key=ID, province_id=ID, name=TEXT, code=TEXT),
        required=("province_key", "province_id"),
        unique=("province_id",),
    ),
    Table(
        "dim_store",
        dict(
            store_key=ID,
            store_id=ID,
            name=TEXT,
            city=TEXT,
            province=TEXT,
            postal_code=TEXT,
        ),
        required=("store_key", "store_id"),
        unique=("store_id",),
    ),
    Table(
        "dim_date",
        dict(
            date_key=INT,
            calendar_date="date",
            year=INT,
            month=INT,
            day=INT,
            quarter=INT,
        ),
        required=("date_key", "calendar_date"),
        unique=("calendar_date",),
    ),
)

_BUYER_REFERENCES = dict(customer_key="dim_customer", channel_key="dim_channel")

FACTS = _index_by_name(
    Table(
        "fact_order",
        dict(
            order_id=ID,
            customer_key=ID,
            channel_key=ID,
            date_key=INT,
            store_key=ID,
            province_key=ID,
            status=TEXT,
            currency_code=TEXT,
            subtotal=MONEY,
            tax_amount=MONEY,
            shipping_fee=MONEY,
            total_amount=MONEY,
            amount_with_tax_without_shipping="decimal(13,2)",
        ),
        required=("order_id", "channel_key", "date_key"),
        references=dict(
            _BUYER_REFERENCES,
            date_key="dim_date",
            store_key="dim_store",
            province_key="dim_province",
        ),
    ),
    Table(
        "fact_order_item",
        dict(
            order_item_id=ID,
            order_id=ID,
            product_key=ID,
            customer_key=ID,
            channel_key=ID,
            date_key=INT,
            store_key=ID,
            order_status=TEXT,
            quantity=INT,
            unit_price=MONEY,
            discount_amount=MONEY,
            line_total=MONEY,
        ),
        required=(
            "order_item_id",
            "order_id",
            "product_key",
            "channel_key",
            "date_key",
            "quantity",
            "unit_price",
            "discount_amount",
            "line_total",
        ),
        references=dict(
            _BUYER_REFERENCES,
            product_key="dim_product",
            date_key="dim_date",
            store_key="dim_store",
        ),
        checks=dict(quantity="quantity > 0"),
    ),
    Table(
        "fact_payment",
        dict(
            payment_id=ID,
            order_id=ID,
            customer_key=ID,
            channel_key=ID,
            store_key=ID,
            payment_date_key=INT,
            method=TEXT,
            status=TEXT,
            amount=MONEY,
            paid_at=TIME,
            transaction_ref=TEXT,
        ),
        required=(
            "payment_id",
            "order_id",
            "channel_key",
            "method",
            "status",
            "amount",
        ),
        references=dict(
            _BUYER_REFERENCES, store_key="dim_store", payment_date_key="dim_date"
        ),
        allowed=dict(method=PAYMENT_METHODS, status=PAYMENT_STATUSES),
    ),
    Table(
        "fact_shipment",
        dict(
            shipment_id=ID,
            order_id=ID,
            customer_key=ID,
            channel_key=ID,
            store_key=ID,
            shipped_date_key=INT,
            delivered_date_key=INT,
            carrier=TEXT,
            tracking_number=TEXT,
            status=TEXT,
            shipped_at=TIME,
            delivered_at=TIME,
        ),
        required=("shipment_id", "order_id", "channel_key", "status"),
        references=dict(
            _BUYER_REFERENCES,
            store_key="dim_store",
            shipped_date_key="dim_date",
            delivered_date_key="dim_date",
        ),
        allowed=dict(status=SHIPMENT_STATUSES),
    ),
    Table(
        "fact_web_session",
        dict(
            session_id=ID,
            customer_key=ID,
            date_key=INT,
            started_at=TIME,
            ended_at=TIME,
            source=TEXT,
            device=TEXT,
        ),
        required=("session_id", "date_key", "started_at"),
        references=dict(customer_key="dim_customer", date_key="dim_date"),
    ),
    Table(
        "fact_nps_response",
        dict(
            nps_id=ID,
            customer_key=ID,
            channel_key=ID,
            date_key=INT,
            score="smallint",
            comment=TEXT,
            responded_at=TIME,
        ),
        required=("nps_id", "channel_key", "date_key", "score", "responded_at"),
        references=dict(_BUYER_REFERENCES, date_key="dim_date"),
        checks=dict(score="score BETWEEN 0 AND 10"),
    ),
)

_MONTH_COLUMNS = dict(year=INT, month_number=INT, month_name=TEXT)
_SALES_GRAIN_REFERENCES = dict(
    date_key="dim_date", channel_key="dim_channel", province_key="dim_province"
)

MARTS = _index_by_name(
    Table(
        "mart_sales_daily",
        dict(
            date_key=INT,
            channel_key=ID,
            province_key=ID,
            orders=COUNT,
            sales_gross=TOTAL,
            sales_ex_shipping=TOTAL,
            sales_net=TOTAL,
        ),
        key_length=3,
        required=("date_key", "channel_key", "orders"),
        references=_SALES_GRAIN_REFERENCES,
    ),
    Table(
        "mart_product_sales_daily",
        dict(
            date_key=INT,
            product_key=ID,
            channel_key=ID,
            province_key=ID,
            units=COUNT,
            sales=TOTAL,
        ),
        key_length=4,
        required=("date_key", "product_key", "channel_key", "units", "sales"),
        references=dict(_SALES_GRAIN_REFERENCES, product_key="dim_product"),
    ),
    Table(
        "mart_ticket_periods",
        dict(
            period=TEXT,
            channel=TEXT,
            province=TEXT,
            orders=COUNT,
            sales=TOTAL,
            avg_ticket=RATIO,
        ),
        key_length=3,
        required=("period", "channel"),
    ),
    Table(
        "mart_nps_periods",
        dict(
            period=TEXT,
            channel=TEXT,
            **_MONTH_COLUMNS,
            responses=COUNT,
            promoters=COUNT,
            passives=COUNT,
            detractors=COUNT,
            pct_promoters=RATIO,
            pct_passives=RATIO,
            pct_detractors=RATIO,
            nps=RATIO,
        ),
        key_length=2,
        required=(
            "period",
            "channel",
            "responses",
            "promoters",
            "passives",
            "detractors",
        ),
    ),
    Table(
        "mart_users_periods",
        dict(
            period=TEXT,
            **_MONTH_COLUMNS,
            identified=COUNT,
            anonymous=COUNT,
            active_users=COUNT,
        ),
        required=("period", "identified", "anonymous", "active_users"),
    ),
    Table(
        "mart_sessions_by_source_daily",
        dict(date_key=INT, source=TEXT, sessions=COUNT),
        key_length=2,
        required=("date_key", "sessions"),
        references=dict(date_key="dim_date"),
    ),
)

WAREHOUSE = DIMENSIONS | FACTS | MARTS
