from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests import extracts
from tests.comparison import assert_same_rows
from tests.sessions import configured, explain_plan
from tillhouse import Dashboard, Extract, Selection, Star, TableStore
from tillhouse.reporting import dashboard, jobs, kpis
from tillhouse.schema import MONEY
from tillhouse.settings import DEFAULTS, Channel, Labels
from tillhouse.warehouse.loading import publish_tables

GRAND_TOTAL_FILTER = "period = 'Todo el período' AND channel = 'Todos los canales'"


@pytest.fixture(scope="module")
def marts(spark, clean_dir) -> Star:
    store = TableStore(spark)
    publish_tables(Extract.open(spark, clean_dir), store, *dashboard.TABLES)
    return Star.published(spark, store.folder)


def star_with_tables(spark, clean_dir, **tables) -> Star:
    return Star.over(Extract.open(spark, clean_dir), stored=tables)


@pytest.mark.parametrize(
    "selection, sales, orders, ticket, users, nps, ranking",
    [
        (Selection(), 2047, 2, 1023.5, 3, 100 / 3, [600, 100]),
        (Selection(amount="net"), 700, 2, 1023.5, 3, 100 / 3, [600, 100]),
        (Selection(product_key=1), 2047, 2, 1023.5, 3, 100 / 3, [100]),
        (
            Selection(province_key=1, amount="ex_shipping"),
            363,
            1,
            1563.0,
            3,
            100 / 3,
            [200, 100],
        ),
        (Selection(channel_key=2), 484, 1, 484.0, 3, -100.0, [400]),
        (Selection(period="2024-03"), 484, 1, 484.0, 2, 0.0, [400]),
        (Selection(period="2024-04"), 0, 0, None, 1, None, []),
    ],
)
def test_each_kpi_applies_only_relevant_filters(
    marts, selection, sales, orders, ticket, users, nps, ranking
):
    board = Dashboard(marts, selection)
    assert_same_rows(board.cards().collect(), [(sales, orders, ticket, users, nps)])
    assert [
        row.sales for row in board.product_ranking().orderBy("position").collect()
    ] == ranking


def test_month_filter_applies_to_trends_and_nps_distribution(marts):
    board = Dashboard(marts, Selection(period="2024-03", channel_key=1))
    assert_same_rows(board.monthly_trends().collect(), [("2024-03", None, 2, 100.0)])
    segments = [("Detractores", 0, 0.0), ("Pasivos", 0, 0.0), ("Promotores", 1, 100.0)]
    assert_same_rows(board.nps_distribution().collect(), segments)


@pytest.mark.parametrize(
    "choice",
    [{"amount": "tax"}, {"period": "2024-13"}, {"channel_key": 3}, {"province_key": 4}],
)
def test_invalid_selection_raises(marts, choice):
    with pytest.raises(dashboard.SelectionError):
        Dashboard(marts, Selection(**choice))


@pytest.mark.parametrize(
    "mart", ["mart_ticket_periods", "mart_users_periods", "mart_nps_periods"]
)
def test_duplicate_mart_rows_for_selection_raise(spark, marts, mart):
    tables = {name: marts.read(name) for name in dashboard.TABLES}
    duplicated_star = Star(
        spark, stored=tables | {mart: tables[mart].union(tables[mart])}
    )
    for cards_df in (
        Dashboard(duplicated_star).cards(),
        dashboard.kpi_cards_for_all_selections(duplicated_star),
    ):
        with pytest.raises(PySparkException, match="several precomputed rows"):
            cards_df.collect()


def test_overall_average_ticket_is_ratio_of_sums(spark, clean_dir):
    daily_df = extracts.create_dataframe(
        spark,
        [
            (20240101, 1, 1, 6458, "227012130.00"),
            (20240201, 2, None, 4540, "155398506.00"),
        ],
        date_key="int",
        channel_key="bigint",
        province_key="bigint",
        orders="bigint",
        sales_gross=MONEY,
    )
    totals_df = (
        star_with_tables(spark, clean_dir, mart_sales_daily=daily_df)
        .read("mart_ticket_periods")
        .filter(GRAND_TOTAL_FILTER)
    )
    assert {row.province: row.avg_ticket for row in totals_df.collect()} == {
        "North": 35152.07959120471,
        None: 34228.74581497797,
        "Todas las provincias": 34770.92525913803,
    }


def test_overall_nps_is_not_mean_of_channel_scores(spark, clean_dir):
    counts = {1: {10: 854, 7: 761, 6: 376}, 2: {9: 574, 8: 391, 0: 127}}
    rows = [
        (20240101, key, score)
        for key, scores in counts.items()
        for score, n in scores.items()
        for _ in range(n)
    ]
    responses_df = extracts.create_dataframe(
        spark, rows, date_key="int", channel_key="bigint", score="smallint"
    )
    star = star_with_tables(spark, clean_dir, fact_nps_response=responses_df)
    assert {
        row.channel: row.nps
        for row in star.read("mart_nps_periods").filter("year IS NULL").collect()
    } == {
        "ONLINE": 24.008036162732296,
        "OFFLINE": 40.934065934065934,
        "Todos los canales": 30.003243593902045,
    }
    assert kpis.nps(star).first().nps == 30.0


@pytest.mark.parametrize("sign", ["", "-"])
def test_half_cent_rounds_away_from_zero(spark, clean_dir, sign):
    rows = [("PAID", f"{sign}2.01"), ("FULFILLED", None), ("REFUNDED", "50")]
    star = star_with_tables(
        spark,
        clean_dir,
        fact_order=extracts.create_dataframe(
            spark, rows, status="string", total_amount=MONEY
        ),
    )
    assert tuple(kpis.average_ticket(star).first()) == (
        2,
        Decimal(f"{sign}2.01"),
        Decimal(f"{sign}1.01"),
    )
    assert kpis.total_sales(star).first().sales == Decimal(f"{sign}2.01")


def test_period_channels_and_labels_come_from_settings(spark, clean_dir):
    settings = replace(
        DEFAULTS,
        first_day=date(2024, 3, 1),
        channels=(Channel(2, "SHOP", "Our shops", ("CASH",)),),
        labels=Labels(all_periods="All", all_channels="All", all_provinces="All"),
    )
    star = Star.derived(spark, clean_dir, settings)
    assert_same_rows(
        star.read("fact_order", "order_id", "channel_key").collect(), [(2, 1)]
    )
    mart_df = star.read(
        "mart_ticket_periods", "channel", "orders", "period", "province"
    )
    totals_df = mart_df.filter("period = 'All' AND province = 'All'").select(
        "channel", "orders"
    )
    assert_same_rows(totals_df.collect(), [("Our shops", 1), ("All", 1)])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = explain_plan(jobs.kpi_sales_daily(spark, small_dir)).splitlines()
    (pushed_filters,) = [line for line in plan if line.startswith("PushedFilters")]
    (read_schema,) = [line for line in plan if line.startswith("ReadSchema")]
    assert all(
        expr in pushed_filters
        for expr in ("In(channel_id", "In(status", "GreaterThanOrEqual(order_date")
    )
    assert read_schema.count(":") == 6 and "customer_id" not in read_schema
    assert not any("Join" in line for line in plan)
