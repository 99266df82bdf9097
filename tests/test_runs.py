"""Tests for full and incremental runs: lineage, reruns and recovery. All exports are synthetic."""

import logging
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from orderlake.plans.erasure import erase_expired_customers
from orderlake.plans.increment import run_increment
from orderlake.plans.layout import Lake
from orderlake.sources.tables import ParquetTable
from tests.checks import FailingAppendTable, row_counts, file_mtimes
from tests.samples import write_landing_csv, make_line

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 1, day, 6) for day in (6, 7, 8))

FIRST_DELIVERY = [
    make_line(1),
    make_line(1),
    make_line(2),
    make_line(3, order_id="SO-2", order_date="8/1/2024"),
]
SECOND_DELIVERY = [
    make_line(2),
    *[make_line(4, order_id="SO-3", order_date="05/01/2025")] * 2,
    make_line(5, city="Rye", sales="12.5"),
    make_line(5, city="Rye"),
    make_line(6, order_id=None, order_date=None, customer_name="Cher"),
]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    lake = Lake.at(spark, str(tmp_path / "the lake"))
    write_landing_csv(lake.landing, "first.csv", FIRST_DELIVERY)
    return lake


def with_failing_layer(lake: Lake, layer: str) -> Lake:
    return replace(lake, **{layer: FailingAppendTable(**vars(lake.tables[layer]))})


def snapshot_lake(lake: Lake) -> dict[str, Counter]:
    lineage_cols = ("file_path", "path_file", "execution_datetime")
    return {
        name: row_counts(table.read().drop(*lineage_cols))
        for name, table in lake.tables.items()
    }


@pytest.mark.parametrize("run", [run_increment])
def test_runs_validate_arguments(spark, run):
    with pytest.raises(TypeError, match="run_time"):
        run(spark, "anywhere", "2025-01-01")
    with pytest.raises(TypeError, match="root"):
        run(spark, None, MONDAY)


def test_incremental_runs_append_without_rewriting_files(spark, lake):
    run_increment(spark, lake, MONDAY)
    mtimes_before = file_mtimes(lake.silver.path)
    no_input_counts = run_increment(spark, lake, TUESDAY)
    assert no_input_counts == {
        "bronze": 0,
        "silver": 0,
        "golden_sales": 0,
        "golden_customer": 1,
    }

    write_landing_csv(
        lake.landing,
        "second.csv",
        [row | {"discount": "0.25"} for row in SECOND_DELIVERY],
    )
    written_counts = run_increment(spark, lake, WEDNESDAY)
    assert written_counts == {
        "bronze": 6,
        "silver": 5,
        "golden_sales": 3,
        "golden_customer": 2,
    }
    assert mtimes_before.items() < file_mtimes(lake.silver.path).items()
    assert row_counts(lake.silver.read(), "discount") == {(None,): 3, ("0.25",): 5}


def test_erasure_recovers_from_failure_and_removes_all_copies(spark, lake, tmp_path):
    class FailingClearTable(ParquetTable):
        def clear_partition(self, partition, schema):
            raise OSError("made-up stop in the middle of a swap")

    expired_ids = {"customer_id": "CU-GONE", "order_id": "SO-GONE"}
    old_rows = [
        make_line(10, order_date="06/01/2024", **expired_ids),
        make_line(11, order_date=None, **expired_ids),
        make_line(
            12, order_date="05/01/2024", customer_id="CU-GONE", order_id="SO-SHARED"
        ),
        make_line(13, order_date="05/01/2024", customer_id=" ", order_id="SO-SHARED"),
        make_line(
            14, order_date="07/01/2024", customer_id="CU-EDGE", order_id="SO-EDGE"
        ),
    ]
    write_landing_csv(lake.landing, "old.csv", old_rows)
    run_increment(spark, lake, MONDAY)
    december_mtimes = file_mtimes(f"{lake.silver.path}/year=2024/month=12")

    failing_lake = replace(lake, silver=FailingClearTable(**vars(lake.silver)))
    with pytest.raises(OSError, match="made-up"):
        erase_expired_customers(failing_lake, MONDAY.date(), 365)
    erase_expired_customers(lake, MONDAY.date(), 365)
    assert set(row_counts(lake.silver.read(), "row_id")) == {
        (n,) for n in (1, 2, 3, 13, 14)
    }
    assert ("SO-SHARED",) in row_counts(lake.golden_sales.read(), "order_id")
    assert file_mtimes(f"{lake.silver.path}/year=2024/month=12") == december_mtimes
    run_increment(spark, lake, MONDAY)
    for file in tmp_path.rglob("*.parquet"):
        assert "GONE" not in str(pq.ParquetFile(file).read().to_pylist())
