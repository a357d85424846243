from __future__ import annotations

import pytest

from tests import extracts
from tests.comparison import assert_matches_sql, run_sql
from tests.sessions import written_plans
from tillhouse import plain_sql
from tillhouse.plans import validate
from tillhouse.quality.checks import CHECKS
from tillhouse.schema import SOURCES
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import TableStore

CATALOGS = ("province", "product_category", "product", "store")


def test_report_counts_violations_per_rule_and_lists_failing_examples(
    spark, awkward_dir, tmp_path
):
    report = {
        row.rule: row
        for row in validate.source_validation_report(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    _, expected_counts = run_sql(
        plain_sql.load_statement("violations_per_rule"), awkward_dir
    )
    assert len(report) == 74
    assert {
        rule: row.violations for rule, row in report.items() if not row.passed
    } == dict(expected_counts)
    # The edge-case extract violates every rule except the catalog primary keys, which are tested below.
    assert {tuple(row) for row in report.values() if row.passed} == {
        (f"pk:{t}", 0, True, None) for t in CATALOGS
    }

    snapshot = TableStore(spark, str(tmp_path)).snapshot()
    assert validate.SCORECARD_TABLE in snapshot
    for name, check in CHECKS.items():
        violations = snapshot.read(name).collect()
        for rule in {row.rule for row in violations}:
            violating_keys = {
                str(row[check.offender]) for row in violations if row.rule == rule
            }
            examples = report[rule].examples.split(",")
            assert set(examples) <= violating_keys and len(set(examples)) == min(
                5, len(violating_keys)
            )


def test_check_runs_on_in_memory_dataframes(spark):
    orders_df = extracts.create_dataframe(
        spark,
        [(1, 7, 1, None, "2024-02-05 11:00:00")],
        **SOURCES["sales_order"].columns,
    )
    session_rows = [("1", "7", "2024-02-05 11:00:01")]
    sessions_df = extracts.create_dataframe(
        spark, session_rows, **dict.fromkeys(SOURCES["web_session"].columns, "string")
    )
    extract = Extract.from_frames(
        spark, {"sales_order": orders_df, "web_session": sessions_df}
    )
    assert [
        row.order_id for row in CHECKS["dq_order_within_session"].run(extract).collect()
    ] == [1]


def test_detects_duplicate_catalog_keys(spark, tmp_path):
    tables = {
        name: rows + rows[:1] * (name in CATALOGS)
        for name, rows in extracts.make_clean_extract().items()
    }
    violations_df = CHECKS["dq_unique_keys"].run(
        Extract.open(spark, extracts.write(tables, tmp_path))
    )
    expected_rules = [
        *(f"pk:{table}" for table in CATALOGS),
        "unique:product.sku",
        "unique:province.code",
    ]
    assert {
        row.rule: row.occurrences for row in violations_df.collect()
    } == dict.fromkeys(expected_rules, 2)


@pytest.mark.parametrize(
    "check, rule, table, row, column, last_good, first_bad",
    [
        (
            "dq_line_amounts",
            "line_total",
            "sales_order_item",
            0,
            "line_total",
            "100.01",
            "100.02",
        ),
        (
            "dq_order_amounts",
            "order_total",
            "sales_order",
            0,
            "total_amount",
            "1562.99",
            "1562.98",
        ),
        (
            "dq_channel_and_shipping",
            "shipping_fee",
            "sales_order",
            0,
            "subtotal",
            "44999.99",
            "45000",
        ),
        (
            "dq_payments",
            "store_payment_delay",
            "payment",
            1,
            "paid_at",
            "2024-03-06 12:05:00",
            "2024-03-06 12:05:00.5",
        ),
        (
            "dq_time_bounds",
            "store_hours",
            "sales_order",
            1,
            "order_date",
            "2024-03-06 20:59:59",
            "2024-03-06 21:00:00",
        ),
        (
            "dq_order_within_session",
            "order_within_session",
            "web_session",
            0,
            "ended_at",
            "2024-02-05 11:00:00",
            "2024-02-05 10:59:59.999999",
        ),
        (
            "dq_survey_after_fulfilment",
            "survey_after_fulfilment",
            "nps_response",
            0,
            "responded_at",
            "2024-02-14 00:00:00",
            "2024-02-13 23:59:59",
        ),
    ],
)
def test_rule_fails_just_past_boundary_value(
    spark, tmp_path, check, rule, table, row, column, last_good, first_bad
):
    def get_violated_rules(value, subdir):
        tables = extracts.make_clean_extract()
        tables[table][row][column] = value
        extract = Extract.open(spark, extracts.write(tables, tmp_path / subdir))
        return [violation.rule for violation in CHECKS[check].run(extract).collect()]

    assert get_violated_rules(last_good, "good") == []
    assert get_violated_rules(first_bad, "bad") == [rule]


def test_checks_share_order_scans_and_match_reference_sql(
    spark, no_broadcast, awkward_dir
):
    store = TableStore(spark)
    with written_plans(spark) as plans:
        validate.source_validation_report(spark, awkward_dir, store.folder)
    assert 0 < sum(plan.count("/sales_order.parquet]") for plan in plans) <= 12
    for name in CHECKS:
        assert_matches_sql(
            store.read(name), plain_sql.load_statement(name), awkward_dir
        )
