"""Customer dormancy (churn) prediction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import time_between, timestamp_ntz_literal
from tillhouse.models.training import feature_vector, fit_and_predict
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import materialize

DAY = timedelta(days=1)


def predict_dormancy_risk(
    extract: Extract, scored_at: datetime, horizon: timedelta
) -> DataFrame:
    """Predict each known buyer's probability of placing no order within `horizon` after `scored_at`.

    Returns customer_id, dormant (the observed outcome) and risk.

    The model is trained on a snapshot taken one horizon earlier, so all its labels are known by `scored_at`.
    Features are derived only from order and session timestamps.
    """
    snapshot_times = {False: scored_at - horizon, True: scored_at}
    order_features = _build_activity_features(
        extract, "sales_order", "order_date", snapshot_times, horizon, "orders"
    )
    session_features = _build_activity_features(
        extract, "web_session", "started_at", snapshot_times, horizon, "sessions"
    )
    feature_exprs = (
        "log1p(orders_idle_days)",
        "log1p(orders_age_days)",
        "log1p(orders)",
        "log1p(orders_recent)",
        # Expected number of orders since the last one, at the customer's historical order rate.
        "log1p(orders_idle_days * orders / (orders_age_days - orders_idle_days + 30))",
        "log1p(least(orders_idle_days, sessions_idle_days))",
        "log1p(coalesce(sessions, 0))",
        "log1p(coalesce(sessions_recent, 0))",
    )
    buyers = (
        order_features.filter("orders > 0")
        .join(session_features, ["customer_id", "is_scored"], "left")
        .select(
            "customer_id",
            "is_scored",
            F.expr("orders_ahead = 0 AS dormant"),
            feature_vector(map(F.expr, feature_exprs)).alias("features"),
        )
    )
    buyers = materialize(buyers, "buyer-features")

    train_df = buyers.filter("NOT is_scored").selectExpr(
        "features", "double(dormant) AS label"
    )
    scoring_df = buyers.filter("is_scored").join(
        extract.distinct("customer_account"), "customer_id", "semi"
    )
    # With so few features, this solver fits a logistic regression in a few iterations.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
    predictions = fit_and_predict(
        estimator, train_df, scoring_df, "risk", without_examples=0.5
    )
    return predictions.select("customer_id", "dormant", "risk")


def _build_activity_features(
    extract: Extract,
    table_name: str,
    time_column: str,
    snapshot_times: dict[bool, datetime],
    horizon: timedelta,
    prefix: str,
) -> DataFrame:
    """Compute event frequency, recency, tenure and the next horizon's event count per customer and snapshot."""
    horizon_days = horizon / DAY
    snapshot_structs = [
        F.struct(
            F.lit(is_scored).alias("is_scored"),
            time_between(time_column, timestamp_ntz_literal(as_of), DAY).alias("age"),
        )
        for is_scored, as_of in snapshot_times.items()
    ]
    events = extract.distinct(
        table_name,
        "customer_id",
        time_column,
        where=f"customer_id IS NOT NULL AND {time_column} IS NOT NULL",
    )
    return (
        events.select("customer_id", F.inline(F.array(*snapshot_structs)))
        .groupBy("customer_id", "is_scored")
        .agg(
            F.expr(f"count_if(age >= 0) AS {prefix}"),
            F.expr(f"count_if(age >= 0 AND age < {horizon_days}) AS {prefix}_recent"),
            F.expr(f"min(age) FILTER (WHERE age >= 0) AS {prefix}_idle_days"),
            F.expr(f"max(age) AS {prefix}_age_days"),
            F.expr(f"count_if(age < 0 AND age >= -{horizon_days}) AS {prefix}_ahead"),
        )
    )
