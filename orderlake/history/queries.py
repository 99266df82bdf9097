"""History queries that run on a directory of archived tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.history import extracts, origins, versions
from orderlake.periods import RESTATED_SPAN
from orderlake.sources.readers import read_table

HALF_YEAR_CLOSE = datetime(2024, 7, 1)


def golden_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest state in golden sales as of the end of the first half of 2024."""
    return versions.get_snapshot_as_of(
        read_table(spark, data_dir, "order_history"), HALF_YEAR_CLOSE
    )


def golden_sales_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a validity period to each appended version of an order."""
    return versions.build_version_periods(read_table(spark, data_dir, "order_history"))


def golden_sales_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each past run appended, to identify runs that loaded duplicate rows."""
    return versions.audit_runs(read_table(spark, data_dir, "order_history"))


def golden_sales_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each golden sales row back to its source landing files."""
    landing_files = read_table(spark, data_dir, "landing_files")
    return origins.trace_header_lineage(
        read_table(spark, data_dir, "order_lines"), landing_files
    )


def golden_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order headers not yet loaded, superseded versions and orders removed from the source."""
    history = read_table(spark, data_dir, "order_history")
    return origins.reconcile_headers(
        read_table(spark, data_dir, "order_lines"), history
    )


def extract_multiset_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the next extract adds to the current one, counting duplicates."""
    next_df = read_table(spark, data_dir, "order_lines_next")
    return extracts.find_added_rows(read_table(spark, data_dir, "order_lines"), next_df)


def extract_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that the next extract inserts, updates or deletes."""
    current_df = read_table(spark, data_dir, "order_lines")
    next_df = read_table(spark, data_dir, "order_lines_next")
    return extracts.build_change_feed(current_df, next_df, RESTATED_SPAN)


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly line counts and amounts before and after applying the next extract."""
    current_df = read_table(spark, data_dir, "order_lines")
    next_df = read_table(spark, data_dir, "order_lines_next")
    return extracts.compute_restated_sales(current_df, next_df, RESTATED_SPAN)
