"""Dashboard queries, served from the marts.

Additive metrics are summed from the daily marts. Ratios and distinct counts are never re-aggregated: they
are read from the single matching row of a period mart. Each metric applies only the filters that its data
supports:

    metric                 period  channel  province  product  amount
    sales                    x        x        x                 x
    orders, ticket           x        x        x
    product ranking          x        x        x         x
    NPS and its segments     x        x
    active users             x
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import sum_or_zero
from tillhouse.functions.dates import date_key_to_month, month_label
from tillhouse.operators.frames import (
    full_outer_join_all,
    union_by_name,
    aggregate_with_subtotals,
)
from tillhouse.operators.numbering import nulls_last, with_catalog_row_numbers
from tillhouse.schema import TOTAL
from tillhouse.settings import Labels
from tillhouse.warehouse.marts import period_label
from tillhouse.warehouse.star import Star

TABLES = (
    "mart_product_sales_daily",
    "mart_sales_daily",
    "mart_ticket_periods",
    "mart_users_periods",
    "mart_nps_periods",
    "dim_channel",
    "dim_province",
    "dim_product",
)
AMOUNT_COLUMNS = {
    "gross": "sales_gross",
    "ex_shipping": "sales_ex_shipping",
    "net": "sales_net",
}

# Surrogate keys start at 1, so 0 is a safe sentinel for "all". A null key already means "none".
_ALL = 0


class SelectionError(ValueError):
    """Raised when a dashboard filter value is invalid or unknown."""


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values. None disables a filter; `period` is a month in yyyy-MM format."""

    period: str | None = None
    channel_key: int | None = None
    province_key: int | None = None
    product_key: int | None = None
    amount: str = "gross"

    def __post_init__(self) -> None:
        if self.amount not in AMOUNT_COLUMNS:
            raise SelectionError(
                f"unknown amount {self.amount!r}; choose from {', '.join(AMOUNT_COLUMNS)}"
            )
        if self.period is not None and not re.fullmatch(
            r"\d{4}-(0[1-9]|1[0-2])", self.period
        ):
            raise SelectionError(
                f"period {self.period!r} is not a month written yyyy-MM"
            )


class Dashboard:
    """Panel queries for one selection. An unknown channel or province raises `SelectionError` on construction."""

    def __init__(self, star: Star, selection: Selection = Selection()) -> None:
        self._star = star
        self._selection = selection
        self._labels = star.settings.labels
        self._period = selection.period or self._labels.all_periods
        self._channel = self._name_of(
            "channel", selection.channel_key, self._labels.all_channels
        )
        self._province = self._name_of(
            "province", selection.province_key, self._labels.all_provinces
        )

    def sales_totals(self) -> DataFrame:
        """Return one row with total sales and orders, both 0 if no rows match."""
        return self._sales().agg(_total("sales"), sum_or_zero("orders").alias("orders"))

    def cards(self) -> DataFrame:
        """Return one row with sales, orders, avg_ticket, active_users and nps. The last three are null without data."""
        filters = {"period": self._period, "channel": self._channel}
        return full_outer_join_all(
            self.sales_totals(),
            _assert_unique_keys(
                self._cells(
                    "mart_ticket_periods", **filters, province=self._province
                ).select("avg_ticket")
            ),
            _assert_unique_keys(
                self._cells("mart_users_periods", period=self._period).select(
                    "active_users"
                )
            ),
            _assert_unique_keys(
                self._cells("mart_nps_periods", **filters).select("nps")
            ),
        )

    def sales_monthly(self) -> DataFrame:
        monthly_sales = (
            self._sales()
            .groupBy(date_key_to_month().alias("month"))
            .agg(_total("sales"))
        )
        return monthly_sales.withColumn("month", month_label("month"))

    def users_monthly(self) -> DataFrame:
        return self._monthly(self._cells("mart_users_periods"), "active_users")

    def nps_monthly(self) -> DataFrame:
        return self._monthly(
            self._cells("mart_nps_periods", channel=self._channel), "nps"
        )

    def monthly_trends(self) -> DataFrame:
        """Join monthly sales, active users and NPS. A metric is null for months in which it has no data."""
        return full_outer_join_all(
            self.sales_monthly(), self.users_monthly(), self.nps_monthly(), on=["month"]
        )

    def sales_by_province(self) -> DataFrame:
        """Return position, province_key, province and sales. Sales without a province are grouped into one row."""
        return self._league(
            self._sales_per_province(), "province", self._labels.no_province
        )

    def product_ranking(self) -> DataFrame:
        """Rank products by sales, returning position, product_key, product and sales."""
        return self._league(
            self._sales_per_product(), "product", self._labels.unknown_product
        )

    def nps_distribution(self) -> DataFrame:
        """Return segment, responses and pct, or no rows if there are no responses."""
        nps_df = self._cells(
            "mart_nps_periods", period=self._period, channel=self._channel
        )
        return _explode_nps_segments(nps_df, self._labels).drop("period", "channel")

    def panels(self) -> DataFrame:
        """Return all dashboard metrics in long format: panel, item, value."""
        cards = self.cards()
        panel_dfs = {
            "cards": cards.unpivot([], cards.columns, "item", "value"),
            "sales_monthly": self.sales_monthly(),
            "sales_by_province": self._sales_per_province().select(
                F.coalesce(
                    F.col("province_key").cast("string"),
                    F.lit(self._labels.no_province_item),
                ),
                "sales",
            ),
            "product_ranking": self._sales_per_product(),
            "users_monthly": self.users_monthly(),
            "nps_monthly": self.nps_monthly(),
            "nps_distribution": self.nps_distribution().select("segment", "pct"),
        }
        return union_by_name(
            df.toDF("key", "number").selectExpr(
                f"'{panel}' AS panel", "string(key) item", "double(number) value"
            )
            for panel, df in panel_dfs.items()
        )

    def _name_of(self, dimension: str, key: int | None, all_label: str) -> str | None:
        if key is None:
            return all_label
        row = (
            self._star.read(f"dim_{dimension}", f"{dimension}_key", "name")
            .filter(F.col(f"{dimension}_key") == key)
            .first()
        )
        if row is None:
            raise SelectionError(f"unknown {dimension} key {key!r}")
        return row["name"]

    def _cells(self, mart: str, **filters: str | int | None) -> DataFrame:
        df = self._star.read(mart)
        for name, value in filters.items():
            df = df.filter(F.col(name) == F.lit(value))
        return df

    def _days(self, mart: str, *filter_columns: str) -> DataFrame:
        filters = {name: getattr(self._selection, name) for name in filter_columns}
        df = self._cells(
            mart, **{name: key for name, key in filters.items() if key is not None}
        )
        if self._selection.period is None:
            return df
        month_start_key = int(self._selection.period.replace("-", "") + "01")
        return df.filter(
            F.col("date_key").between(month_start_key, month_start_key + 30)
        )

    def _sales(self) -> DataFrame:
        daily_sales = self._days("mart_sales_daily", "channel_key", "province_key")
        return daily_sales.withColumnRenamed(
            AMOUNT_COLUMNS[self._selection.amount], "sales"
        )

    def _sales_per_province(self) -> DataFrame:
        return self._sales().groupBy("province_key").agg(_total("sales"))

    def _sales_per_product(self) -> DataFrame:
        daily_sales = self._days(
            "mart_product_sales_daily", "channel_key", "province_key", "product_key"
        )
        return daily_sales.groupBy("product_key").agg(_total("sales"))

    def _monthly(self, mart_df: DataFrame, measure: str) -> DataFrame:
        period = F.col("period")
        period_filter = (
            period != self._labels.all_periods
            if self._selection.period is None
            else period == self._period
        )
        return _assert_unique_keys(
            mart_df.filter(period_filter).select(period.alias("month"), measure),
            "month",
        )

    def _league(
        self, sales: DataFrame, dimension: str, fallback_label: str
    ) -> DataFrame:
        key = f"{dimension}_key"
        dim_df = self._star.read(f"dim_{dimension}", key, "name").withColumn(
            "known", F.lit(True)
        )
        label = F.when(F.col("known"), F.col("name")).otherwise(fallback_label)
        labeled_sales = sales.join(dim_df, key, "left").withColumn(dimension, label)
        sort_keys = [-F.col("sales"), *nulls_last(dimension), *nulls_last(key)]
        ranked = with_catalog_row_numbers(
            labeled_sales, sort_keys, "position", catalog=dim_df
        )
        return ranked.select(F.col("position").cast("int"), key, dimension, "sales")


def kpi_cards_for_all_selections(star: Star) -> DataFrame:
    """Precompute the KPI cards for every selectable period, channel and province. A null key means "all"."""
    labels = star.settings.labels
    keys = ["period", "channel_key", "province_key"]

    def get_dimension_options(dimension: str, all_label: str) -> DataFrame:
        all_option = star.spark.sql("SELECT 1").select(
            F.lit(_ALL).cast("bigint"), F.lit(all_label)
        )
        return (
            star.read(f"dim_{dimension}", f"{dimension}_key", "name")
            .union(all_option)
            .toDF(f"{dimension}_key", dimension)
        )

    def to_array_subquery(df: DataFrame) -> Column:
        return df.agg(F.collect_list(F.struct("*"))).scalar()

    # The settings bound the number of months and channels, so both fit in small arrays on each province row.
    periods = star.read("mart_users_periods", "period", "active_users")
    selections = (
        get_dimension_options("province", labels.all_provinces)
        .withColumns(
            {
                "periods": to_array_subquery(periods),
                "channels": to_array_subquery(
                    get_dimension_options("channel", labels.all_channels)
                ),
            }
        )
        .select("*", F.inline("periods"))
        .select("*", F.inline("channels"))
    )
    totals = aggregate_with_subtotals(
        star.read("mart_sales_daily").withColumn("month", date_key_to_month()),
        {"month": None, "channel_key": _ALL, "province_key": _ALL},
        [F.sum(name).alias(name) for name in ("orders", *AMOUNT_COLUMNS.values())],
    )
    tickets = star.read(
        "mart_ticket_periods", "period", "channel", "province", "avg_ticket"
    )
    cards = (
        selections.join(totals.withColumn("period", period_label(labels)), keys, "left")
        .join(tickets, ["period", "channel", "province"], "left")
        .join(
            star.read("mart_nps_periods", "period", "channel", "nps"),
            ["period", "channel"],
            "left",
        )
        .selectExpr(
            "period",
            *(f"nullif({key}, {_ALL}) AS {key}" for key in keys[1:]),
            "coalesce(orders, 0) AS orders",
            *(
                f"CAST(coalesce({column}, 0) AS {TOTAL}) AS {column}"
                for column in AMOUNT_COLUMNS.values()
            ),
            "avg_ticket",
            "active_users",
            "nps",
        )
    )
    return _assert_unique_keys(cards, *keys)


def nps_distribution_for_all_selections(star: Star) -> DataFrame:
    """Return period, channel, segment, responses and pct for every selection that has responses."""
    return _explode_nps_segments(star.read("mart_nps_periods"), star.settings.labels)


def filter_options(star: Star) -> DataFrame:
    """Return the filter options as filter_name, value and label. Only months with web activity are listed."""
    if "mart_users_periods" in star.stored:
        months = (
            star.read("mart_users_periods", "period", "year")
            .filter("year IS NOT NULL")
            .select("period")
        )
    else:
        session_months = (
            star.read("fact_web_session", "date_key")
            .select(date_key_to_month().alias("month"))
            .distinct()
        )
        months = session_months.select(month_label("month").alias("period"))
    dimension_options = (
        star.read(f"dim_{dimension}", f"{dimension}_key", "name").selectExpr(
            f"'{dimension}' AS filter_name",
            f"string({dimension}_key) AS value",
            "name AS label",
        )
        for dimension in ("channel", "province", "product")
    )
    return union_by_name(
        [
            months.selectExpr(
                "'period' AS filter_name", "period AS value", "period AS label"
            ),
            *dimension_options,
        ]
    )


def _total(column: str) -> Column:
    return sum_or_zero(column).cast(TOTAL).alias(column)


def _assert_unique_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows with a runtime assertion that fails on duplicate keys, since the match would be ambiguous."""
    value_aggs = [F.first(name).alias(name) for name in df.columns if name not in keys]
    uniqueness_check = F.assert_true(
        F.col("matches") <= 1, "a selection matches several precomputed rows"
    )
    return (
        df.groupBy(*keys)
        .agg(*value_aggs, F.count("*").alias("matches"))
        .filter(uniqueness_check.isNull())
        .drop("matches")
    )


def _explode_nps_segments(nps_df: DataFrame, labels: Labels) -> DataFrame:
    segments = [
        F.struct(
            F.lit(getattr(labels, name)).alias("segment"),
            F.col(name).alias("responses"),
            F.col(f"pct_{name}").alias("pct"),
        )
        for name in ("detractors", "passives", "promoters")
    ]
    periods_with_responses = _assert_unique_keys(nps_df, "period", "channel").filter(
        "responses > 0"
    )
    return periods_with_responses.select(
        "period", "channel", F.inline(F.array(*segments))
    )
