"""Shipment transit time prediction from features known at dispatch."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_period, time_between, timestamp_ntz_literal
from tillhouse.models.training import fit_and_predict
from tillhouse.operators.lookup import lookup
from tillhouse.rules.delivery import transit_days, with_delivery_window
from tillhouse.rules.orders import with_destination
from tillhouse.schema import TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import materialize

HOUR = timedelta(hours=1)
# Feature hashing keeps the model size fixed and handles unseen carriers and provinces without retraining.
NUM_HASH_FEATURES = 256


def predict_transit_hours(extract: Extract, first_scored_day: date) -> DataFrame:
    """Predict transit hours for shipments dispatched on or after `first_scored_day`.

    Returns shipment_id, actual_hours and predicted_hours.

    A linear model, trained on shipments delivered before that day, estimates carrier and route effects relative
    to the promised delivery window, which already accounts for weekends, holidays and seasonal delays.
    """
    settings = extract.settings
    split_time = timestamp_ntz_literal(first_scored_day)
    within_period = in_period("shipped_at", settings) & in_period(
        "delivered_at", settings
    )
    is_valid = within_period & F.expr("delivered_at > shipped_at")
    shipments = extract.distinct(
        "shipment", "order_id", "carrier", "shipped_at", "delivered_at", where=is_valid
    )
    orders = extract.distinct("sales_order", "channel_id", "shipping_address_id")
    orders = with_destination(orders, extract, "city", "province_id")
    shipment_routes = lookup(
        shipments, orders, "order_id", profile=extract.delivered("shipment")
    )
    # Stores mostly deliver within their own province, which is assumed here to avoid a join.
    shipment_routes = shipment_routes.withColumn(
        "origin_province_id", F.col("province_id")
    ).withColumns(transit_days(settings))

    dispatch_features = {
        "carrier": F.expr("upper(trim(carrier))"),
        "route": F.expr("concat_ws(' ', channel_id, fewest_days, most_days)"),
        "province": F.expr("string(province_id)"),
        "weekday": F.expr("string(weekday(shipped_at))"),
        "hour": F.hour("shipped_at"),
        "hours_to_earliest": time_between(
            "shipped_at", F.col("earliest_date").cast(TIME), HOUR
        ),
        "hours_to_latest": time_between(
            "shipped_at", F.col("latest_date").cast(TIME), HOUR
        ),
    }
    features_df = with_delivery_window(shipment_routes, settings).select(
        "shipment_id",
        (F.col("delivered_at") < split_time).alias("is_example"),
        (F.col("shipped_at") >= split_time).alias("is_scored"),
        time_between("shipped_at", "delivered_at", HOUR).alias("label"),
        *(feature.alias(name) for name, feature in dispatch_features.items()),
    )
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=list(dispatch_features),
        outputCol="features",
    )
    features_df = hasher.transform(materialize(features_df, "parcel-features"))

    estimator = LinearRegression(solver="normal", regParam=0.1)
    predictions = fit_and_predict(
        estimator,
        features_df.filter("is_example"),
        features_df.filter("is_scored"),
        "predicted_hours",
    )
    return predictions.selectExpr(
        "shipment_id", "label AS actual_hours", "predicted_hours"
    )
