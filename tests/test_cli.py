"""Tests for the CLI, run against the shared test SparkSession."""

from contextlib import nullcontext
from datetime import datetime

import pytest

from orderlake import cli
from orderlake.catalog import QUERIES
from orderlake.plans.layout import Lake
from tests.checks import row_counts
from tests.samples import write_landing_csv, make_line


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command and returns its stdout."""
    monkeypatch.setattr(cli, "create_session", lambda: nullcontext(spark))

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_describes_every_query(command):
    descriptions = dict(line.split(": ", 1) for line in command("list").splitlines())
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_then_maintain_and_audit(spark, command, tmp_path):
    lake = Lake.at(spark, str(tmp_path))
    write_landing_csv(lake.landing, "orders.csv", [make_line()])
    command("run", tmp_path, "--run-time", "2025-01-01T08:00+02:00")
    assert row_counts(lake.silver.read(), "execution_datetime") == {
        (datetime(2025, 1, 1, 6),): 1
    }

    lake.golden_sales.append(lake.golden_sales.read())
    assert "removed 1 repeated rows" in command("maintain", tmp_path)
    assert "customer_first_name" in command("audit", tmp_path)


@pytest.mark.parametrize("arguments", [("run", "--incremental"), ("stream", "--once")])
def test_incremental_and_streaming_loads_populate_golden_sales(
    spark, command, tmp_path, arguments
):
    lake = Lake.at(spark, str(tmp_path))
    write_landing_csv(lake.landing, "orders.csv", [make_line()])
    command(*arguments, tmp_path)
    assert row_counts(lake.golden_sales.read(), "order_id") == {("SO-1",): 1}


def test_query_prints_or_writes_result(spark, command, odd_tables, tmp_path):
    assert "missing_columns" in command("query", "csv_header_validation", odd_tables)
    command("query", "column_profile", odd_tables, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 15
    with pytest.raises(SystemExit):
        command("query", "unknown", odd_tables)
