"""Tests that in-place table updates are idempotent and leave unaffected partitions untouched."""

from collections import Counter
from datetime import date, datetime

import pytest

from orderlake.periods import NEXT_RUN_TIME, RESTATED_SPAN, RUN_TIME
from orderlake.plans import silver
from orderlake.schema import DATE_PARTS
from orderlake.sources.tables import ParquetTable
from tests.checks import row_counts, file_mtimes
from tests.samples import make_extract, make_line, table

MARCH_PARTITION = "year=2024/month=03"


@pytest.fixture
def target(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "target"), DATE_PARTS)


@pytest.fixture
def aside(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "aside"))


@pytest.fixture
def listing(spark):
    arrival_times = {
        1: datetime(2024, 3, 31),
        2: datetime(2024, 12, 31),
        3: datetime(2024, 12, 31),
    }
    rows = [
        {"file_id": n, "file_name": "same.csv", "landed_at": ts}
        for n, ts in arrival_times.items()
    ]
    return table(spark, "landing_files", rows)


def test_silver_can_deduplicate_across_files(spark):
    lines_df = make_extract(spark, [make_line(file_id=2), make_line(file_id=1)])
    assert silver.to_silver(lines_df, RUN_TIME).count() == 2
    assert row_counts(
        silver.to_silver(lines_df, RUN_TIME, ignore=["file_id"]), "file_id"
    ) == {(1,): 1}


def test_every_line_is_either_accepted_or_quarantined(spark, target, aside):
    rows = [
        make_line(1),
        make_line(2, ship_date=None),
        make_line(3, order_id=" ", sales="$3"),
    ] * 2
    silver.load_silver_with_quarantine(
        make_extract(spark, rows), target, aside, RUN_TIME
    )
    assert row_counts(target.read(), "row_id", "sales") == Counter(
        [(1, 12.5), (2, 12.5)]
    )
    assert row_counts(aside.read(), "sales", "reasons") == {
        ("$3", "no_order_id,bad_amount"): 1
    }


def test_upsert_moves_line_with_changed_date_and_preserves_other_partitions(
    spark, target, aside
):
    old_rows = [
        make_line(1, order_date="01/03/2024"),
        make_line(2, order_date="01/04/2024"),
        make_line(None),
    ]
    silver.upsert_lines(make_extract(spark, old_rows), target, aside, RUN_TIME)
    march_mtimes = file_mtimes(f"{target.path}/{MARCH_PARTITION}")

    new_df = make_extract(
        spark,
        [make_line(2, discount="0.1"), make_line(3), make_line(None)],
        "order_lines_next",
    )
    for _ in range(2):
        silver.upsert_lines(new_df, target, aside, NEXT_RUN_TIME)
        assert row_counts(target.read(), "row_id", "month", "discount") == Counter(
            [(1, "03", None), (2, "12", "0.1"), (3, "12", None)]
        )
    assert file_mtimes(f"{target.path}/{MARCH_PARTITION}") == march_mtimes
    assert aside.read().count() == 1


def test_overwrite_date_span_clears_stale_partitions_and_preserves_undated_lines(
    spark, target
):
    order_dates = {
        1: "01/03/2024",
        2: "02/12/2024",
        3: "03/12/2024",
        4: "3/12/2024",
        5: "01/04/2024",
    }
    old_df = make_extract(
        spark,
        [make_line(n, order_date=date_str) for n, date_str in order_dates.items()],
    )
    target.overwrite(silver.to_silver(old_df, RUN_TIME))
    march_mtimes = file_mtimes(f"{target.path}/{MARCH_PARTITION}")

    new_df = make_extract(spark, [make_line(6), make_line(7, order_date="01/04/2024")])
    for _ in range(2):
        silver.overwrite_date_span(new_df, target, RESTATED_SPAN, NEXT_RUN_TIME)
        assert row_counts(target.read(), "row_id") == Counter(
            [(1,), (4,), (5,), (6,), (7,)]
        )
    assert file_mtimes(f"{target.path}/{MARCH_PARTITION}") == march_mtimes
