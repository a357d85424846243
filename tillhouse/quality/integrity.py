"""Checks for the uniqueness, foreign key and domain constraints declared in the source schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import is_true
from tillhouse.functions.measures import is_valid_score, is_known_channel
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.operators.partitioning import repartition_by_key
from tillhouse.quality.findings import Rule, violations
from tillhouse.quality.orders import OrderRules
from tillhouse.rules.orders import order_address_references
from tillhouse.schema import SOURCES, Table
from tillhouse.session import run_concurrently
from tillhouse.settings import Settings
from tillhouse.sources.extract import Extract

UNIQUE_KEYS = {f"pk:{table.name}": (table, table.id) for table in SOURCES.values()} | {
    f"unique:{table.name}.{column}": (table, column)
    for table in SOURCES.values()
    for column in table.unique
}
FOREIGN_KEYS = {
    f"fk:{table.name}.{column}": (table, column)
    for table in SOURCES.values()
    for column in table.references
}
DOMAINS = {
    f"domain:{table.name}.{column}": (table, column)
    for table in SOURCES.values()
    for column in table.allowed
}

_ORDERS = SOURCES["sales_order"]
_UNKNOWN_ORDER_CONDITION = "copies IS NULL"


def unique_keys(extract: Extract, flagged_df: DataFrame | None = None) -> DataFrame:
    """Find duplicate ids, emails, SKUs and province codes in the raw data. Null strings are treated as empty."""

    def find_duplicates(rule: str, table: Table, column: str) -> DataFrame:
        if table is _ORDERS:
            return repeated_order_rules(extract.settings).violations(
                extract, flagged_df
            )
        key_expr = column if column == table.id else f"coalesce({column}, '')"
        keys_df = extract.delivered(table.name).selectExpr(f"{key_expr} AS value")
        duplicates_df = (
            repartition_by_key(keys_df, "value", [keys_df])
            .groupBy("value")
            .count()
            .filter("count > 1")
        )
        return duplicates_df.selectExpr(
            f"'{rule}' AS rule", "string(value) AS value", "count AS occurrences"
        )

    return union_by_name(
        run_concurrently(
            extract.spark,
            lambda rule: find_duplicates(rule, *UNIQUE_KEYS[rule]),
            UNIQUE_KEYS,
        )
    )


def repeated_order_rules(settings: Settings) -> OrderRules:
    details = {
        "value": F.col("order_id").cast("string"),
        "occurrences": F.col("copies"),
    }
    return OrderRules(["copies"], [Rule("pk:sales_order", "copies > 1", **details)])


def foreign_keys(extract: Extract, flagged_df: DataFrame | None = None) -> DataFrame:
    """Find rows whose foreign key has no match in the referenced table. Null keys are allowed."""

    def find_orphans(rule: str) -> DataFrame:
        table, column = FOREIGN_KEYS[rule]
        raw_df = extract.delivered(table.name)
        parent_table = table.references[column]
        df = raw_df.selectExpr(f"{table.id} AS row_id", column).filter(
            f"{column} IS NOT NULL"
        )
        if parent_table == "channel":
            df = df.filter(~is_known_channel(extract.settings))
        elif parent_table == _ORDERS.name and flagged_df is not None:
            missing_keys_df = flagged_df.filter(_UNKNOWN_ORDER_CONDITION).select(column)
            df = lookup(
                df, missing_keys_df, column, "semi", profile=raw_df, copies=True
            )
        else:
            parent_keys_df = extract.distinct(parent_table).toDF(column)
            df = lookup(
                df,
                parent_keys_df,
                column,
                "anti",
                profile=raw_df,
                copies=True,
                sized=True,
            )
        return df.selectExpr(
            f"'{rule}' AS rule", "row_id", f"bigint({column}) AS value"
        )

    orphan_orders_df = order_reference_rules(extract.settings).violations(
        extract, flagged_df, F.col("order_id").alias("row_id")
    )
    other_rules = [
        rule for rule, (table, _) in FOREIGN_KEYS.items() if table is not _ORDERS
    ]
    return union_by_name(
        [orphan_orders_df, *run_concurrently(extract.spark, find_orphans, other_rules)]
    ).distinct()


def order_reference_rules(settings: Settings) -> OrderRules:
    lookup_cols = {
        column: column.removesuffix("_id")
        for column in _ORDERS.references
        if column != "channel_id"
    }

    def build_fk_rule(column: str) -> Rule:
        is_known = (
            F.col(lookup_cols[column]).isNotNull()
            if column in lookup_cols
            else is_known_channel(settings)
        )
        return Rule(
            f"fk:sales_order.{column}",
            F.col(column).isNotNull() & ~is_known,
            value=F.col(column).cast("long"),
        )

    return OrderRules(
        lookup_cols.values(), [build_fk_rule(column) for column in _ORDERS.references]
    )


def unknown_order_rules(settings: Settings) -> OrderRules:
    """Build the rule that flags nonexistent order ids referenced by line items, payments or shipments."""
    return OrderRules(
        ["sales_order_item", "payment", "shipment"],
        [Rule("unknown_order", _UNKNOWN_ORDER_CONDITION)],
    )


def domains(extract: Extract, flagged_df: DataFrame | None = None) -> DataFrame:
    """Find codes outside their allowed set, out-of-range scores and quantities, and non-ASCII emails."""
    extract = (
        extract
        if flagged_df is None
        else extract.with_table(_ORDERS.name, flagged_df.filter("copies > 0"))
    )
    return union_by_name(
        violations(
            extract.delivered(table),
            table_rules,
            F.col(SOURCES[table].id).alias("row_id"),
        )
        for table, table_rules in _domain_rules().items()
    ).distinct()


def order_domain_rules(settings: Settings) -> OrderRules:
    return OrderRules((), _domain_rules()[_ORDERS.name])


def _domain_rules() -> dict[str, list[Rule]]:
    rule_specs = [
        (table.name, rule, column, ~is_true(F.col(column).isin(*table.allowed[column])))
        for rule, (table, column) in DOMAINS.items()
    ]
    rule_specs += [
        ("nps_response", "score_range", "score", ~is_true(is_valid_score())),
        (
            "sales_order_item",
            "positive_quantity",
            "quantity",
            ~is_true(F.col("quantity") > 0),
        ),
        (
            "customer_account",
            "ascii_email",
            "email",
            F.col("email").rlike(r"[^\x00-\x7F]"),
        ),
    ]
    rules_by_table: dict[str, list[Rule]] = {}
    for table, rule, column, is_invalid in rule_specs:
        rules_by_table.setdefault(table, []).append(
            Rule(rule, is_invalid, value=F.col(column).cast("string"))
        )
    return rules_by_table


def address_single_owner(extract: Extract) -> DataFrame:
    """Find customer addresses used for billing or shipping by more than one customer."""
    customer_refs_df = order_address_references(extract).filter(
        F.col("address_id") > extract.settings.last_store_address_id
    )
    counts_df = customer_refs_df.groupBy("address_id").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    return counts_df.filter("customers > 1").selectExpr(
        "'address_single_owner' AS rule", "*"
    )
