"""Tests for streaming jobs across micro-batches, restarts and batch replay after a crash."""

from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from orderlake.periods import RUN_DATE
from orderlake.schema import DATE_PARTS
from orderlake.sources.tables import ParquetTable
from orderlake.sources.workspace import get_shared_folder
from orderlake.streaming import current, layers
from orderlake.streaming.runner import StreamRun, stream_lines
from tests.checks import row_counts, file_mtimes
from tests.samples import make_line, make_stored_header, table, write_rows

EARLY_LINES = [
    make_line(1),
    make_line(1),
    make_line(2, order_date="31/12/2099", file_id=5, sales="1"),
]
# An exact duplicate, a duplicate from another file, an older version of a line and an undated line.
LATE_LINES = [
    make_line(1),
    make_line(1, file_id=2),
    make_line(2, order_date="01/01/2024", file_id=4, sales="x"),
    make_line(None, order_date=None),
]


@pytest.fixture
def target(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "target"), DATE_PARTS)


@pytest.fixture
def play(spark, tmp_path):
    """Return a function that streams both batches, restarting in between, then replays the second."""
    input_dir = tmp_path / "inbox"
    file_numbers = count()
    input_dir.mkdir()
    run = StreamRun(str(tmp_path / "checkpoint"), available_now=True)

    def run_with_replay(start_query) -> None:
        for batch in (EARLY_LINES, LATE_LINES):
            write_rows(
                input_dir / f"{next(file_numbers)}.parquet", "order_lines", batch
            )
            start_query(stream_lines(spark, str(input_dir)), run).awaitTermination()
        # Simulate a crash between writing a batch and committing it to the checkpoint.
        for commit_file in Path(run.checkpoint, "commits").glob("*1*"):
            commit_file.unlink()
        replay_query = start_query(stream_lines(spark, str(input_dir)), run)
        replay_query.awaitTermination()
        assert replay_query.lastProgress.batchId == 1

    return run_with_replay


def test_bronze_ingests_each_row_exactly_once(play, target):
    play(lambda lines_df, run: layers.stream_to_bronze(lines_df, target, run))
    bronze_df = target.read()
    assert row_counts(bronze_df, "Row ID", "month") == Counter(
        {(1, "12"): 4, (2, "12"): 1, (2, "01"): 1, (None, None): 1}
    )
    assert bronze_df.dropna(subset=["file_path", "execution_datetime"]).count() == 7


def test_silver_deduplicates_across_files_and_batches(play, target):
    play(lambda lines_df, run: layers.stream_to_silver(lines_df, target, run))
    assert row_counts(target.read(), "row_id", "sales") == Counter(
        [(1, 12.5), (2, 1.0), (2, None), (None, 12.5)]
    )


def test_golden_sales_appends_new_headers_and_cleans_up_temp_files(spark, play, target):
    target.append(table(spark, "order_history", [make_stored_header()]))
    temp_mtimes = file_mtimes(get_shared_folder(spark))
    play(
        lambda lines_df, run: layers.stream_to_golden_sales(
            lines_df, target, "inbox", run
        )
    )
    assert row_counts(target.read(), "year", "path_file") == Counter(
        [("2024", "/old/silver"), ("2024", "inbox"), ("2099", "inbox"), (None, "inbox")]
    )
    assert file_mtimes(get_shared_folder(spark)) == temp_mtimes


def test_customer_counts_include_each_distinct_line_once(spark, play, target):
    play(
        lambda lines_df, run: current.stream_customer_counts(
            lines_df, target.path, RUN_DATE, run
        )
    )
    assert row_counts(current.customer_counts_table(spark, target.path).read()) == {
        ("CU-1", "Ann Lee", "Home", "Avia", 3, 3, 3, 5): 1
    }


def test_daily_totals_keep_late_data_after_far_future_date(play, target):
    play(lambda lines_df, run: current.stream_daily_totals(lines_df, target.path, run))
    assert row_counts(target.read(), "order_date", "line_count", "amount") == Counter(
        [
            (date(2024, 12, 30), 2, 25.0),
            (date(2099, 12, 31), 1, 1.0),
            (date(2024, 1, 1), 1, 0.0),
            (None, 1, 12.5),
        ]
    )


def test_older_version_does_not_overwrite_newer_version(spark, play, target):
    play(lambda lines_df, run: current.stream_latest_lines(lines_df, target.path, run))
    latest_df = current.latest_lines_table(spark, target.path).read()
    assert row_counts(latest_df, "row_id", "file_id") == Counter([(1, 2), (2, 5)])


@pytest.mark.parametrize("stream", ["customers", "lines"])
def test_small_batch_does_not_rewrite_large_table(spark, tmp_path, target, stream):
    input_dir = tmp_path / "inbox"
    run = StreamRun(str(tmp_path / "checkpoint"), available_now=True)
    input_dir.mkdir()
    for batch_size in (500, 5000, 1):
        mtimes_before = file_mtimes(target.path)
        rows = [
            make_line(n, customer_id=str(n), file_id=batch_size)
            for n in range(batch_size)
        ]
        write_rows(input_dir / f"{batch_size}.parquet", "order_lines", rows)
        lines_df = stream_lines(spark, str(input_dir))
        if stream == "lines":
            current.stream_latest_lines(lines_df, target.path, run).awaitTermination()
        else:
            current.stream_customer_counts(
                lines_df, target.path, RUN_DATE, run
            ).awaitTermination()
        mtimes_after = file_mtimes(target.path)
        new_files = [
            f"{target.path}/{name}"
            for name in mtimes_after.keys() - mtimes_before.keys()
        ]
        assert (
            mtimes_before.items() <= mtimes_after.items()
            and spark.read.parquet(*new_files).count() == batch_size
        )
