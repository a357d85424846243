"""Classify NPS detractors from the text of their comments."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import has_text
from tillhouse.functions.dates import in_period, timestamp_ntz_literal
from tillhouse.functions.measures import HIGHEST_DETRACTOR, is_valid_score
from tillhouse.models.training import fit_and_predict
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import materialize

# Feature hashing needs no vocabulary, so the model's size doesn't grow with the number of comments.
NUM_HASH_FEATURES = 1 << 16
# Matches a word in any script, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}']+|\p{So}"


def predict_detractor_probability(extract: Extract, split_date: date) -> DataFrame:
    """Return `nps_id`, the `detractor` label and its predicted probability for comments on or after `split_date`.

    A naive Bayes model is trained on the earlier comments, using only their text. Features include both unigrams
    and bigrams, so it can distinguish "not sturdy" from "sturdy".
    """
    is_usable = (
        is_valid_score()
        & in_period("responded_at", extract.settings)
        & has_text("comment")
    )
    responses = extract.distinct(
        "nps_response",
        (F.col("score") <= HIGHEST_DETRACTOR).alias("detractor"),
        (F.col("responded_at") >= timestamp_ntz_literal(split_date)).alias("is_scored"),
        "comment",
        where=is_usable,
    )
    tokens = F.regexp_extract_all(F.lower("comment"), F.lit(_TOKEN_PATTERN), 0)
    tokenized = materialize(responses, "comments").withColumn("words", tokens)
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    features_df = hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )

    train_df = features_df.filter("NOT is_scored").selectExpr(
        "features", "double(detractor) AS label"
    )
    test_df = features_df.filter("is_scored")
    predictions = fit_and_predict(
        NaiveBayes(smoothing=0.1),
        train_df,
        test_df,
        "probability",
        without_examples=0.5,
    )
    return predictions.select("nps_id", "detractor", "probability")
