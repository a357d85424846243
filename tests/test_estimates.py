"""Compare sketch estimates with exact results and evaluate models against actuals from a holdout period."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import extracts
from tests.comparison import run_sql
from tillhouse import Extract, Star, TableStore, plain_sql
from tillhouse.analytics import jobs as analytics
from tillhouse.models import comments, demand, dormancy, transit
from tillhouse.models import jobs as models


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


def run_exact_query(query, source_dir):
    return run_sql(plain_sql.render_query(query), source_dir)[1]


def area_under_roc(labeled_scores):
    """Compute ROC AUC, the probability that a positive scores above a negative, from (label, score) pairs."""
    negatives = sorted(score for label, score in labeled_scores if not label)
    doubled_ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for label, s in labeled_scores
        if label
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negatives))


@pytest.mark.parametrize("source", ["large_dir", "awkward_dir"])
def test_approx_active_users_meets_error_and_sketch_size_bounds(request, spark, source):
    source_dir = request.getfixturevalue(source)
    store = TableStore(spark)
    estimates = {
        row[:2]: row
        for row in analytics.approx_active_users(
            spark, source_dir, store.folder
        ).collect()
    }
    _, expected = run_sql(plain_sql.load_statement("exact_active_users"), source_dir)
    assert estimates.keys() == {row[:2] for row in expected}
    for grain, start, identified, anonymous in expected:
        row = estimates[grain, start]
        assert abs(row.identified - identified) <= max(2, 0.05 * identified)
        assert (row.anonymous, row.active_users) == (
            anonymous,
            row.identified + anonymous,
        )
    assert (
        store.read("visitor_sketch_daily").agg(F.max(F.length("customers"))).first()[0]
        < 17_000
    )


@pytest.mark.parametrize("source", ["large_dir", "awkward_dir"])
def test_approx_percentiles_are_observed_totals_within_rank_tolerance(
    request, spark, source
):
    source_dir = request.getfixturevalue(source)
    estimates = {
        row[:2]: row
        for row in analytics.approx_ticket_percentiles(spark, source_dir).collect()
    }
    _, expected = run_sql(plain_sql.load_statement("sorted_order_totals"), source_dir)
    assert estimates.keys() == {row[:2] for row in expected}
    for period, channel, totals in expected:
        row = estimates[period, channel]
        assert row.orders == len(totals) and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lower_rank = bisect_left(totals, value)
            upper_rank = bisect_right(totals, value)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * len(totals) and upper_rank >= (
                quantile - 0.002
            ) * len(totals)


def test_sales_forecast_beats_mean_baseline(spark, large_dir):
    rows = models.sales_forecast_daily(spark, large_dir).collect()
    daily_orders = run_exact_query(
        "SELECT day, channel, count(*) FROM valid_orders GROUP BY ALL", large_dir
    )
    counts = {(day, channel): orders for day, channel, orders in daily_orders}
    baseline_query = "SELECT channel, count(*) / 609 FROM valid_orders WHERE month < '2025-09' GROUP BY ALL"
    baseline = dict(run_exact_query(baseline_query, large_dir))
    assert {(row.day, row.channel) for row in rows} == {
        (date(2025, 9, d), c) for d in range(1, 31) for c in baseline
    }
    assert all(
        row.actual_orders == counts.get((row.day, row.channel), 0)
        and row.forecast_orders >= 0
        for row in rows
    )
    total_abs_error = sum(abs(row.actual_orders - row.forecast_orders) for row in rows)
    assert total_abs_error <= 0.8 * sum(
        abs(row.actual_orders - baseline[row.channel]) for row in rows
    )


def test_dormancy_model_meets_auc_threshold(spark, large_dir):
    rows = models.customer_dormancy_model(spark, large_dir).collect()
    _, expected = run_sql(plain_sql.load_statement("dormancy_outcomes"), large_dir)
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(0 <= row.risk <= 1 for row in rows)
    assert area_under_roc([row[1:] for row in rows]) >= 0.7


def test_delivery_time_model_beats_mean_baseline(spark, large_dir):
    rows = models.delivery_time_model(spark, large_dir).collect()
    _, shipments = run_sql(plain_sql.load_statement("transit_hours"), large_dir)
    assert {row[0]: row[1] for row in rows} == pytest.approx(
        {key: hours for key, hours, _, is_test in shipments if is_test}
    )
    train_hours = [hours for _, hours, is_train, _ in shipments if is_train]
    baseline = sum(train_hours) / len(train_hours)
    total_abs_error = sum(abs(row.actual_hours - row.predicted_hours) for row in rows)
    assert total_abs_error <= 0.85 * sum(
        abs(row.actual_hours - baseline) for row in rows
    )


def test_comment_model_meets_auc_threshold(spark, large_dir):
    rows = models.detractor_comment_model(spark, large_dir).collect()
    _, expected = run_sql(plain_sql.load_statement("commented_detractors"), large_dir)
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    assert area_under_roc([row[1:] for row in rows]) >= 0.75


def test_comment_model_uses_full_text_and_ignores_case(spark, tmp_path):
    # The survey comments are synthetic.
    train_examples = [
        (2, "not sturdy"),
        (10, "sturdy"),
        (1, "flimsy"),
        (9, "not flimsy"),
    ] * 5
    test_texts = [
        "not sturdy",
        "NOT Sturdy",
        "not flimsy",
        "filler " * 20_000 + "not sturdy",
        "filler " * 20_000,
        " ",
        "¿?",
    ]
    rows = [
        {"score": score, "comment": text, "responded_at": "2025-01-01"}
        for score, text in train_examples
    ]
    rows += [
        {"score": n, "comment": text, "responded_at": "2025-06-01"}
        for n, text in enumerate(test_texts)
    ]
    source_dir = extracts.write(
        {"nps_response": [row | {"nps_id": n} for n, row in enumerate(rows)]}, tmp_path
    )
    predictions = (
        comments.predict_detractor_probability(
            Extract.open(spark, source_dir), date(2025, 6, 1)
        )
        .orderBy("nps_id")
        .collect()
    )
    negated, mixed_case, praise, long_complaint, long_neutral, blank, symbols = (
        row.probability for row in predictions
    )
    assert negated == mixed_case > 0.5 > praise
    assert long_complaint > long_neutral
    assert 0 < blank == symbols < 1


LEAKAGE_CASES = {
    "demand": (
        lambda extract: demand.forecast_orders(
            Star.over(extract), date(2025, 9, 1)
        ).drop("actual_orders"),
        {"sales_order": lambda df: df.filter("order_date < '2025-09-01'")},
    ),
    "dormancy": (
        lambda extract: dormancy.predict_dormancy_risk(
            extract, datetime(2025, 6, 2), timedelta(days=120)
        ).drop("dormant"),
        {
            "sales_order": lambda df: df.filter("order_date <= '2025-06-02'").drop(
                "status"
            ),
            "web_session": lambda df: df.filter("started_at <= '2025-06-02'").drop(
                "ended_at"
            ),
            "customer_account": lambda df: df.select("customer_id"),
        },
    ),
    "transit": (
        lambda extract: transit.predict_transit_hours(extract, date(2025, 7, 1)).drop(
            "actual_hours"
        ),
        {
            "shipment": lambda df: df.drop("status").withColumn(
                "delivered_at",
                F.when(
                    F.expr(
                        "delivered_at > shipped_at AND delivered_at BETWEEN '2025-07-01' AND '2025-09-30'"
                    ),
                    F.expr("TIMESTAMP_NTZ '2025-09-30 12:00:00'"),
                ).otherwise(F.col("delivered_at")),
            )
        },
    ),
}


@pytest.mark.parametrize("model", LEAKAGE_CASES)
def test_predictions_have_no_future_data_leakage(spark, small_dir, model):
    predict, masks = LEAKAGE_CASES[model]
    full = masked = Extract.open(spark, small_dir)
    for table, mask in masks.items():
        masked = masked.with_table(table, mask(full.delivered(table)))
    full_preds, masked_preds = (
        {row[:-1]: row[-1] for row in predict(extract).collect()}
        for extract in (full, masked)
    )
    assert len(set(masked_preds.values())) > 10
    assert full_preds == pytest.approx(masked_preds, rel=1e-6)
