"""Registry of data-quality checks and the per-rule pass/fail summary."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_rows, full_outer_join_all, union_by_name
from tillhouse.quality import amounts, fulfilment, integrity, timeline
from tillhouse.quality.orders import OrderRules
from tillhouse.settings import Settings

EXAMPLES_PER_RULE = 5


class Check(NamedTuple):
    """A function that finds violations, the rules it covers, and the column that identifies a violating record.

    If `screens` is set, the function also accepts the orders flagged by those rules as its second argument.
    """

    run: Callable[..., DataFrame]
    rules: Sequence[str]
    offender: str
    screens: Sequence[Callable[[Settings], OrderRules]] = ()


CHECKS = {
    "dq_foreign_keys": Check(
        integrity.foreign_keys,
        list(integrity.FOREIGN_KEYS),
        "row_id",
        [integrity.order_reference_rules, integrity.unknown_order_rules],
    ),
    "dq_order_within_session": Check(
        timeline.order_within_session, ["order_within_session"], "order_id"
    ),
    "dq_address_single_owner": Check(
        integrity.address_single_owner, ["address_single_owner"], "address_id"
    ),
    "dq_line_amounts": Check(
        amounts.line_amounts,
        ["line_total", "list_price", "one_line_per_product"],
        "order_item_id",
    ),
    "dq_payments": Check(
        fulfilment.payments,
        [
            "payment_fields",
            "payment_amount",
            "payment_method",
            "paid_after_order",
            "store_payment_delay",
        ],
        "payment_id",
    ),
    "dq_shipment_fields": Check(
        fulfilment.shipment_fields, ["shipment_fields"], "shipment_id"
    ),
    "dq_survey_after_fulfilment": Check(
        timeline.survey_after_fulfilment, ["survey_after_fulfilment"], "nps_id"
    ),
    "dq_unique_keys": Check(
        integrity.unique_keys,
        list(integrity.UNIQUE_KEYS),
        "value",
        [integrity.repeated_order_rules],
    ),
    "dq_domains": Check(
        integrity.domains,
        [*integrity.DOMAINS, "score_range", "positive_quantity", "ascii_email"],
        "row_id",
        [integrity.order_domain_rules],
    ),
    "dq_order_amounts": Check(
        amounts.order_amounts,
        ["order_has_lines", "subtotal", "tax", "order_total"],
        "order_id",
        [amounts.order_amount_rules],
    ),
    "dq_channel_and_shipping": Check(
        fulfilment.channel_and_shipping,
        [
            "store_matches_channel",
            "counter_sale",
            "online_not_to_store",
            "shipping_fee",
        ],
        "order_id",
        [fulfilment.shipping_rules],
    ),
    "dq_order_states": Check(
        fulfilment.order_states,
        ["one_payment", "max_one_shipment", "paid_online_ships", "state_combination"],
        "order_id",
        [fulfilment.state_rules],
    ),
    "dq_time_bounds": Check(
        timeline.time_bounds,
        ["not_after_cutoff", "order_in_period", "session_interval", "store_hours"],
        "row_id",
        [timeline.order_time_rules],
    ),
    "dq_created_before_use": Check(
        timeline.created_before_use,
        ["order_after_signup", "address_before_order", "session_after_signup"],
        "row_id",
        [timeline.early_order_rules],
    ),
    "dq_inactive_customers": Check(
        timeline.inactive_customers,
        ["inactive_customers"],
        "customer_id",
        [timeline.inactive_buyer_rules],
    ),
}


def summarise(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule of the given checks, including passing rules: rule, violations, passed, examples.

    The results are read twice, so they should be materialized. Spark applies the example limit within each
    task before the shuffle, so even a rule that a third of all rows violate won't overload a task.
    """
    violations_df = union_by_name(
        df.selectExpr("rule", f"string({CHECKS[name].offender}) AS offender")
        for name, df in results.items()
    )
    counts_df = violations_df.groupBy("rule").agg(F.count("*").alias("violations"))

    row_num = F.row_number().over(Window.partitionBy("rule").orderBy("offender"))
    top_n_df = (
        violations_df.distinct()
        .withColumn("place", row_num)
        .filter(F.col("place") <= EXAMPLES_PER_RULE)
    )
    examples_df = top_n_df.groupBy("rule").agg(
        F.expr("array_join(array_sort(collect_list(offender)), ',') AS examples")
    )

    rule_rows = ({"rule": rule} for name in results for rule in CHECKS[name].rules)
    rules_df = literal_rows(violations_df.sparkSession, rule_rows, "rule string")
    return full_outer_join_all(
        rules_df, counts_df, examples_df, on=["rule"]
    ).selectExpr(
        "rule",
        "coalesce(violations, 0) AS violations",
        "violations IS NULL AS passed",
        "examples",
    )
