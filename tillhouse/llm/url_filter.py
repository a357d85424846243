"""Allow or block URLs by rule, falling back to a character n-gram classifier when no rule matches.

Two character language models, one for accepted and one for rejected URLs, are fitted by counting over all examples.
Each is a variable-order Markov model: a character's probability is interpolated (Witten and Bell, 1991) over the
contexts that meet a minimum count. The models are tables and scoring is a join, so there is no limit on model
size. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import first_match
from tillhouse.llm.calibration import Calibration
from tillhouse.llm.expressions import (
    ascii_lower,
    let,
    or_empty,
    unique_column_name,
    with_fields,
)
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
ORDER, MIN_CONTEXT_COUNT = 4, 2

_CLASSES = ("accepted", "rejected")
# Neither character can occur in a host or a path, so they are safe to use as start and end markers.
_BEGIN, _END = "#", "?"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_FOLDS = 5
_SCORE_DECIMALS = 3


@dataclass(frozen=True)
class Rule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Per-class counts of each context (`contexts`) and of each context plus the next character (`events`)."""

    events: DataFrame
    contexts: DataFrame
    order: int
    min_context_count: int
    calibration: Calibration = Calibration()

    def log_ratios(self, addresses: DataFrame) -> DataFrame:
        """Replace `address` with its digest and the per-character mean of log P(accepted) - log P(rejected).

        Input rows are expected to be distinct.
        """
        other_cols = [name for name in addresses.columns if name != "address"]
        keyed = addresses.withColumn("digest", _hash_address("address"))
        ngrams = keyed.select(
            "digest",
            *other_cols,
            F.explode(_char_ngrams("address", self.order)).alias("gram"),
        )
        # Spark's size estimate ignores the explode. A left join prevents it from broadcasting the n-grams.
        scored = lookup(
            ngrams,
            materialize(self._gram_ratios(ngrams), "url-gram-ratios"),
            "gram",
            "left",
            exploded=True,
        )
        return scored.groupBy("digest", *other_cols).agg(
            F.avg("log_ratio").cast("double").alias("log_ratio")
        )

    def calibrated(self, held_out: DataFrame) -> UrlModel:
        """Return a copy of the model calibrated on held-out rows of `label` and `log_ratio`.

        The ratios are bounded, so their histogram is small enough to collect.
        """
        histogram = (
            held_out.groupBy(F.round("log_ratio", _SCORE_DECIMALS))
            .agg(*_class_count_columns())
            .collect()
        )
        return replace(
            self,
            calibration=Calibration.fit(
                *np.array(sorted(histogram), float).reshape(-1, 3).T
            ),
        )

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Return the log-ratio of each distinct n-gram's last character, as a decimal so sums are order-independent."""
        suffixes = _explode_contexts(
            materialize(ngrams.select("gram").distinct(), "url-grams"), self.order
        )
        suffix_counts = lookup(suffixes, self.contexts, "context", exploded=True)
        suffix_counts = lookup(
            suffix_counts, self.events, "event", profile=suffixes, exploded=True
        )
        count_cols = [
            f"{name}{suffix}"
            for name in _CLASSES
            for suffix in ("", "_total", "_kinds")
        ]
        chains = suffix_counts.groupBy("gram").agg(
            F.sort_array(F.collect_list(F.struct("depth", *count_cols))).alias("chain")
        )
        log_p_accepted, log_p_rejected = (
            F.log(self._probability(F.col("chain"), name)) for name in _CLASSES
        )
        return chains.select(
            "gram",
            (log_p_accepted - log_p_rejected).cast("decimal(14,10)").alias("log_ratio"),
        )

    def _probability(self, context_chain: Column, class_name: str) -> Column:
        """Interpolate from the empty context up to the longest one that meets the minimum count for this class."""

        def interpolate(lower_order_prob: Column, counts: Column) -> Column:
            total = counts[f"{class_name}_total"]
            num_distinct = counts[f"{class_name}_kinds"]
            smoothed = (
                F.coalesce(counts[class_name], F.lit(0))
                + num_distinct * lower_order_prob
            ) / (total + num_distinct)
            return F.when(total >= self.min_context_count, smoothed).otherwise(
                lower_order_prob
            )

        return F.aggregate(
            context_chain, F.lit(_UNSEEN_CHARACTER_PROBABILITY), interpolate
        )


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add `host`, `path`, and the name and verdict of the longest matching rule (null if no rule matches).

    The host follows the first `://` and has A-Z lowercased; the path ends before `?` or `#`. Both are empty for
    a null URL or one without `://`. Block rules take precedence among rules of equal length.
    """
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )

    def with_rule(url_parts: Column) -> Column:
        conditions = [
            (rule.fits(url_parts["host"], url_parts["path"]), rule)
            for rule in ranked_rules
        ]
        name = first_match(
            (condition, rule.name) for condition, rule in conditions
        ).cast("string")
        verdict = first_match(
            (condition, rule.verdict) for condition, rule in conditions
        ).cast("string")
        return url_parts.withField("rule", name).withField("verdict", verdict)

    return with_fields(
        pages,
        let(_host_and_path(url_col), with_rule),
        ("host", "path", "rule", "verdict"),
    )


def fit_url_model(
    examples: DataFrame,
    is_accepted: Column,
    url_col: str = "url",
    order: int = ORDER,
    min_count: int = MIN_CONTEXT_COUNT,
) -> UrlModel:
    """Fit and calibrate a model on all URLs for which `is_accepted` is not null.

    The model uses contexts of up to `order` characters that occur at least `min_count` times. Addresses (host plus
    path) are deduplicated per class. 80% are used for training, and the rest are held out for calibration.
    """
    addresses = _build_labeled_addresses(
        apply_rules(
            examples.select(url_col, is_accepted.alias("label")).dropna(subset="label"),
            (),
            url_col,
        )
    )
    model = _fit_ngram_counts(addresses, order, min_count)
    return model.calibrated(model.log_ratios(addresses.filter("held_out")))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `apply_rules` columns, `log_ratio` and `p_allow`, using the model's verdict where no rule matches.

    The model allows a URL whose calibrated acceptance probability is at least `threshold`. If no model is given,
    one is trained on the pages that match a rule; if there are none, every probability is 0.5.
    """
    annotated = apply_rules(pages, rules, url_col)
    addresses = _build_labeled_addresses(
        annotated.select("host", "path", (F.col("verdict") == ALLOW).alias("label"))
    )
    scorer = model or _fit_ngram_counts(addresses, ORDER, MIN_CONTEXT_COUNT)
    scores = materialize(scorer.log_ratios(addresses), "url-scores")
    model = model or scorer.calibrated(scores.filter("held_out"))

    join_key = unique_column_name(annotated, "address")
    score_col = unique_column_name(annotated, "score")
    keyed = annotated.withColumn(join_key, _hash_address(F.concat("host", "path")))
    scored = lookup(
        keyed, scores.select("digest", "log_ratio").toDF(join_key, score_col), join_key
    )
    p_allow = model.calibration.probability(F.col(score_col))
    verdict = F.coalesce(
        "verdict", F.when(p_allow >= threshold, ALLOW).otherwise(BLOCK)
    )
    return scored.withColumns(
        {"verdict": verdict, "log_ratio": F.col(score_col), "p_allow": p_allow}
    ).drop(join_key, score_col)


def _build_labeled_addresses(url_parts: DataFrame) -> DataFrame:
    """Build distinct (address, label) rows from host, path and label, and flag those held out from training."""
    distinct = url_parts.select(
        F.concat("host", "path").alias("address"), "label"
    ).distinct()
    return materialize(
        distinct.withColumn(
            "held_out", F.pmod(F.xxhash64("address"), F.lit(_FOLDS)) == 0
        ),
        "urls",
    )


def _fit_ngram_counts(addresses: DataFrame, order: int, min_count: int) -> UrlModel:
    if order < 0 or min_count < 1:
        raise ValueError(
            "the order can't be negative, and a context must be seen at least once"
        )
    train_df = addresses.filter("label IS NOT NULL AND NOT held_out")
    ngrams = train_df.select(
        "label", F.explode(_char_ngrams("address", order)).alias("gram")
    )
    suffixes = _explode_contexts(
        ngrams.groupBy("gram").agg(*_class_count_columns()), order
    )
    events = suffixes.groupBy("context", "event").agg(
        *(F.sum(name).alias(name) for name in _CLASSES)
    )
    events = materialize(events, "url-events")
    contexts = events.groupBy("context").agg(
        *(F.sum(name).alias(f"{name}_total") for name in _CLASSES),
        *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES),
    )
    return UrlModel(events.drop("context"), contexts, order, min_count)


def _class_count_columns() -> list[Column]:
    return [
        F.count_if("label").alias("accepted"),
        F.count_if(~F.col("label")).alias("rejected"),
    ]


def _host_and_path(url_col: str) -> Column:
    host, path = (
        F.regexp_extract(or_empty(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.struct(let(host, ascii_lower).alias("host"), path.alias("path"))


def _hash_address(address: Column | str) -> Column:
    """Hash an address to a fixed-size key. Copying it to every n-gram row would take space quadratic in its length."""
    return F.md5(address)


def _char_ngrams(address_col: str, order: int) -> Column:
    """Return an n-gram for each address character and the end marker, including the `order` preceding characters."""
    padded = F.concat(F.lit(_BEGIN * order), address_col, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram by context length (`depth`), adding `context` and `event` (context plus last character)."""
    return ngrams.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    ).withColumns(
        {
            "event": F.expr("right(gram, depth + 1)"),
            "context": F.expr("left(right(gram, depth + 1), depth)"),
        }
    )
