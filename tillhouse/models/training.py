"""Shared helpers for model training and scoring."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_vector(values: Iterable[Column]) -> Column:
    return array_to_vector(F.array(*(value.cast("double") for value in values)))


def fit_and_predict(
    estimator: Estimator,
    train_df: DataFrame,
    scoring_df: DataFrame,
    output_column: str,
    without_examples: float = 0.0,
) -> DataFrame:
    """Fit on the `features` and `label` of `train_df` and add predictions, floored at zero, to `scoring_df`.

    For a binary label, the prediction is the probability of 1. If the label is constant, fitting is skipped
    and that value is predicted. If there are no labels, the prediction is `without_examples`.
    """
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_df.withColumn(
            output_column, F.lit(without_examples if min_label is None else min_label)
        )
    predictions = estimator.fit(train_df).transform(scoring_df)
    expected_label = (
        vector_to_array("probability")[1]
        if "probability" in predictions.columns
        else F.col("prediction")
    )
    return predictions.select(
        *scoring_df.columns, F.greatest(expected_label, F.lit(0.0)).alias(output_column)
    )
