"""Detect and redact PII by generating candidate spans, scoring them with boosted trees and applying thresholds.

Well-formed emails, IPv4 addresses, card numbers and international phone numbers are confirmed by rule and always
reported. The model covers what the rules miss, such as obfuscated emails, local phone numbers, identity numbers
preceded by a context cue, and credentials, while ignoring dates, amounts and order numbers. Detection is a single
column expression, so documents are read once and never shuffled.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.common import translate
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.calibration import Calibration, sigmoid, threshold_for_precision
from tillhouse.llm.expressions import let, or_empty, prefix_scan, with_fields
from tillhouse.llm.pii_candidates import KINDS, candidates, features
from tillhouse.llm.pii_examples import generate_synthetic_sentences

_FOLDS = 4


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, their margin calibration, and the minimum probability for redacting each kind of PII."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]


def fit_pii_model(
    annotated_df: DataFrame, precision: float = 0.98, max_patterns: int = 50_000
) -> PiiModel:
    """Train a PII model on `text` and `spans`, an array of ground-truth (kind, start, end); null means no spans.

    Positive and negative unconfirmed candidates are counted per feature vector in Spark, and at most `max_patterns`
    vectors, sampled by hash, are collected. The trees are trained on three quarters of the texts. The holdout set is
    used for calibration and to find each kind's lowest threshold that meets `precision`. A kind that never meets it
    is detected by rules only.
    """
    candidates_df = annotated_df.select(
        (F.pmod(F.xxhash64("text"), F.lit(_FOLDS)) == 0).alias("held_out"),
        "spans",
        F.explode_outer(let(or_empty("text"), candidates)).alias("candidate"),
    ).filter("NOT candidate.confirmed")
    is_positive = F.expr(
        "exists(spans, s -> (s.kind, s.start, s.end) = (candidate.kind, candidate.start, candidate.end))"
    )
    features_df = candidates_df.select(
        "held_out",
        "candidate.kind",
        features(F.col("candidate")).alias("features"),
        is_positive.alias("is_right"),
    )
    group_cols = ["held_out", "kind", "features"]
    counts_df = features_df.groupBy(*group_cols).agg(
        F.count_if("is_right"), F.expr("count_if(is_right IS NOT TRUE)")
    )
    rows = counts_df.orderBy(F.xxhash64(*group_cols)).take(max_patterns)
    if not rows:
        raise ValueError("the annotated texts hold no candidate to learn from")

    is_holdout, kinds, vectors, positives, negatives = map(np.array, zip(*rows))
    trees = BoostedTrees.fit(
        vectors[~is_holdout], positives[~is_holdout], negatives[~is_holdout]
    )
    margins, kinds, positives, negatives = (
        values[is_holdout]
        for values in (trees.margins(vectors), kinds, positives, negatives)
    )
    calibration = Calibration.fit(margins, positives, negatives)
    probabilities = sigmoid(calibration.slope * margins + calibration.intercept)
    thresholds = {
        kind: threshold_for_precision(
            *(
                values[kinds == kind]
                for values in (probabilities, positives, negatives)
            ),
            precision,
        )
        for kind in KINDS
    }
    return PiiModel(trees, calibration, thresholds)


def default_pii_model(spark: SparkSession, num_sentences: int = 12_000) -> PiiModel:
    """Train a model on synthetic sentences, for use when the corpus has no annotations."""
    return fit_pii_model(generate_synthetic_sentences(spark, num_sentences))


def find_pii(
    documents: DataFrame, model: PiiModel, text_col: str = "text"
) -> DataFrame:
    """Add `pii_spans`, an array of (kind, start, end, confirmed, probability) sorted by start.

    Offsets are in code points and `end` is exclusive. Confirmed spans are always included, with probability 1. Other
    spans must meet their kind's threshold and are dropped if contained in another selected span. Of two spans with
    the same offsets, the one with the higher probability is kept.
    """

    def score_candidate(candidate: Column) -> Column:
        model_probability = model.calibration.probability(
            let(features(candidate), model.trees.margin)
        )
        probability = (
            F.when(candidate["confirmed"], 1.0)
            .otherwise(model_probability)
            .alias("probability")
        )
        return F.struct(
            *(
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "confirmed")
            ),
            probability,
        )

    selected_spans = F.filter(
        F.transform(let(or_empty(text_col), candidates), score_candidate),
        lambda span: span["confirmed"]
        | (span["probability"] >= translate(span["kind"], model.thresholds)),
    )
    return with_fields(
        documents,
        F.struct(_outermost_spans(selected_spans).alias("pii_spans")),
        ["pii_spans"],
    )


def redact(documents: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add `pii_spans` and replace each span in the text with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Texts without PII are unchanged, including nulls.
    """
    spans = F.col("pii_spans")
    # UTF-32 is fixed-width, so a substring can be located without scanning the preceding characters.
    redacted_text = let(
        F.encode(F.make_valid_utf8(text_col), "UTF-32"),
        lambda utf32: _with_placeholders(utf32, spans),
    )
    detected_df = find_pii(documents, model, text_col)
    return detected_df.withColumn(
        text_col, F.when(F.size(spans) > 0, redacted_text).otherwise(F.col(text_col))
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum. Spans must be sorted by start."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _outermost_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            -span["end"],
            ~span["confirmed"],
            -span["probability"],
            span.alias("span"),
        )

    def drop_nested_spans(sorted_spans: Column) -> Column:
        return let(
            _running_max_ends(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["confirmed"] | (span["end"] > max_ends[i]),
            ),
        )

    return let(
        F.sort_array(F.transform(spans, add_sort_key))["span"], drop_nested_spans
    )


def _with_placeholders(utf32: Column, spans: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(BOM_UTF32_BE),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def build_redacted_text(max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        trailing_text = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2)
        )
        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""), trailing_text
        )

    return let(_running_max_ends(spans), build_redacted_text)
