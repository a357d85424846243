"""Metric definitions for sales, average order value, active users and Net Promoter Score (NPS)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.common import to_column, sum_or_zero, translate
from tillhouse.functions.dates import in_period
from tillhouse.settings import Settings

# NPS survey score range and the detractor and promoter thresholds.
LOWEST_SCORE = 0
HIGHEST_DETRACTOR = 6
LOWEST_PROMOTER = 9
HIGHEST_SCORE = 10


def is_known_channel(settings: Settings) -> Column:
    return F.col("channel_id").isin([channel.id for channel in settings.channels])


def channel_key(settings: Settings) -> Column:
    """Return the surrogate key for `channel_id`, or null for an unknown channel."""
    return translate(
        "channel_id", {c.id: key for key, c in settings.channels_by_key.items()}
    ).cast("bigint")


def channel_code(settings: Settings) -> Column:
    return translate(
        "channel_key",
        {key: channel.code for key, channel in settings.channels_by_key.items()},
    )


def channel_name(settings: Settings) -> Column:
    return translate(
        "channel_key",
        {key: channel.name for key, channel in settings.channels_by_key.items()},
    )


def is_sold(settings: Settings, status_col: str = "status") -> Column:
    """Return whether an order's status counts as a sale."""
    return F.col(status_col).isin(*settings.sold_statuses)


def is_loadable_order(settings: Settings) -> Column:
    """Return whether a source order has a known channel and falls within the reporting period."""
    return is_known_channel(settings) & in_period("order_date", settings)


def is_valid_order(settings: Settings) -> Column:
    """Return whether a source order counts towards the reporting period's sales."""
    return is_loadable_order(settings) & is_sold(settings)


def is_valid_score() -> Column:
    return F.col("score").between(LOWEST_SCORE, HIGHEST_SCORE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def exact_ratio(numerator: Column | str, count: Column | str) -> Column:
    """Divide as decimals. Use for values that are rounded later, since doubles can misrepresent exact ties."""
    return F.try_divide(
        to_column(numerator).cast("decimal(22,2)"),
        to_column(count).cast("decimal(19,0)"),
    )


def score_counts() -> list[Column]:
    """Return aggregates over `score` that count responses, promoters, passives and detractors."""
    score = F.col("score")
    return [
        F.count(score).alias("responses"),
        F.count_if(score >= LOWEST_PROMOTER).alias("promoters"),
        F.count_if((score > HIGHEST_DETRACTOR) & (score < LOWEST_PROMOTER)).alias(
            "passives"
        ),
        F.count_if(score <= HIGHEST_DETRACTOR).alias("detractors"),
    ]


def net_promoter_score(places: int | None = None) -> Column:
    """Compute the NPS (-100 to 100) from the `score_counts` columns."""
    numerator = F.expr("100 * (promoters - detractors)")
    if places is None:
        return ratio(numerator, "responses")
    return F.round(exact_ratio(numerator, "responses"), places).cast("double")


def user_counts() -> list[Column]:
    """Return aggregates for distinct customers, anonymous sessions and active users (the sum of both).

    Expects one row per visitor, with an `is_known` flag and a session `count`.
    """
    identified = F.count_if("is_known")
    anonymous = sum_or_zero(F.expr("if(is_known, NULL, count)"))
    active = identified + anonymous
    return [
        identified.alias("identified"),
        anonymous.alias("anonymous"),
        active.alias("active_users"),
    ]
