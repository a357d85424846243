from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

from tests import extracts
from tillhouse import TableStore
from tillhouse.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv):
        exit_code = main([str(arg) for arg in argv])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


def test_validate_passes_clean_extract_and_reports_failed_rules(
    run, clean_dir, tmp_path
):
    exit_code, output = run("validate", clean_dir)
    assert exit_code == 0 and "all rules passed" in output

    tables = extracts.make_clean_extract()
    tables["nps_response"][0]["score"] = 11
    exit_code, output = run("validate", extracts.write(tables, tmp_path))
    assert exit_code == 1 and "1 rules failed" in output
    assert output.count("true|") == 73 and "top_product" in output


def test_end_to_end_from_rebuild_to_dashboard(spark, run, clean_dir, tmp_path):
    exit_code, output = run("rebuild", clean_dir, tmp_path)
    assert exit_code == 0 and output.count(" bytes") == 18 and "recon_kpis" in output

    assert "1023.50" in run("kpis", tmp_path)[1]
    assert (
        "2047.00"
        in run("sql", tmp_path, "SELECT sum(sales_gross) FROM mart_sales_daily")[1]
    )
    assert (
        "| 400.0|" in run("dashboard", tmp_path, "--channel", 2, "--amount", "net")[1]
    )
    assert run("dashboard", tmp_path, "--province", 9) == (
        1,
        "error: unknown province key 9\n",
    )
    for table, row_count in (
        ("dim_customer", 2),
        ("mart_sales_daily", 2),
        ("order_milestones", 3),
    ):
        assert run("merge", table, clean_dir, tmp_path) == (
            0,
            f"{table} now has {row_count} rows\n",
        )
    assert run("verify", tmp_path)[0] == 0
    assert "1023.50" in run("report", "kpi_headline", clean_dir, tmp_path)[1]
    join_query = "SELECT max(s.currency_code) FROM raw_sales_order s JOIN fact_order USING (order_id)"
    assert "ARS" in run("sql", tmp_path, join_query, "--source", clean_dir)[1]
    assert (
        run("compact", tmp_path, "fact_order")[0] == 0
        and run("paths", tmp_path)[1].count(".csv") == 18
    )

    empty_file = (
        Path(
            TableStore(spark, str(tmp_path)).snapshot().export_path("mart_nps_periods")
        )
        / "extra.csv"
    )
    empty_file.write_text("")
    assert run("dashboard", tmp_path) == (
        1,
        "error: mart_nps_periods: a file is empty\n",
    )


def test_rejected_load_exits_with_code_1(run, awkward_dir, tmp_path):
    for command in (
        ["gate", awkward_dir, tmp_path],
        ["rebuild", awkward_dir, tmp_path, "--strict"],
    ):
        exit_code, output = run(*command)
        assert (
            exit_code == 1
            and "load refused" in output
            and "fact_nps_response" in output
        )


def test_run_command_applies_settings_and_publishes_results(
    spark, run, clean_dir, tmp_path
):
    (tmp_path / "settings.toml").write_text(
        "first_day = 2024-03-01\nlast_day = 2024-03-07"
    )
    store = TableStore(spark, str(tmp_path / "results"))
    for job in ("kpi_sales_daily", "dim_date_coverage"):
        assert (
            run(
                "run",
                job,
                clean_dir,
                "--output",
                store.folder,
                "--settings",
                tmp_path / "settings.toml",
            )[0]
            == 0
        )
    assert [
        store.read(name).count()
        for name in ("kpi_sales_daily", "dim_date", "dim_date_coverage")
    ] == [1, 7, 8]


def test_module_entry_point_fails_when_extract_is_missing(tmp_path):
    command = [
        sys.executable,
        "-m",
        "tillhouse",
        "rebuild",
        str(tmp_path),
        str(tmp_path / "warehouse"),
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1 and "there are no files" in result.stderr
