"""Queries that run the data quality checks against a directory of archived tables."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.periods import REPORTING_SPAN, Span
from orderlake.plans.restore import create_empty_lake, restore_landing
from orderlake.quality import dates, deliveries, inference, repairs, values
from orderlake.schema import CUSTOMER_ATTRIBUTES, TEXT_FIELDS
from orderlake.sources.readers import read_files, read_table
from orderlake.sources.sizing import task_sizing
from orderlake.sources.workspace import materialize, new_temp_path

# Free-text columns that the golden tables use as grouping keys.
GROUPING_TEXT_COLUMNS = ("ship_mode", "city", *CUSTOMER_ATTRIBUTES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the landed lines before relying on their schema."""
    return values.profile_text_columns(
        read_table(spark, data_dir, "order_lines"), TEXT_FIELDS
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rare spelling variants, which split golden rows, to their canonical spelling."""
    return values.find_spelling_variants(
        read_table(spark, data_dir, "order_lines"), GROUPING_TEXT_COLUMNS
    )


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have conflicting header values and produce multiple golden rows."""
    return values.find_conflicting_orders(read_table(spark, data_dir, "order_lines"))


def order_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover order dates that fail strict parsing."""
    return repairs.repair_order_dates(read_table(spark, data_dir, "order_lines"))


def amount_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover amounts that fail strict parsing and would be excluded from totals."""
    return repairs.repair_amounts(read_table(spark, data_dir, "order_lines"))


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List silver's date partitions with their sizes, to find oversized or invalid partitions."""
    return dates.partition_sizes(read_table(spark, data_dir, "order_lines"))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order dates with unusually high or low line counts, after a four-week warm-up period."""
    check_span = Span(REPORTING_SPAN.first + timedelta(weeks=4), REPORTING_SPAN.last)
    return dates.check_daily_volume(
        read_table(spark, data_dir, "order_lines"), check_span
    )


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, duplicate and parse failure counts for every landing file."""
    listing = read_table(spark, data_dir, "landing_files")
    return deliveries.audit_files(read_table(spark, data_dir, "order_lines"), listing)


def dedup_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across files so that resent files are not double-counted."""
    return deliveries.deduplicate_across_files(
        read_table(spark, data_dir, "order_lines")
    )


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are full or partial duplicates of an earlier delivery."""
    return deliveries.find_resent_files(read_table(spark, data_dir, "order_lines"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays, which determine the lookback window for incremental loads."""
    listing = read_table(spark, data_dir, "landing_files")
    return deliveries.arrival_delays(
        read_table(spark, data_dir, "order_lines"), listing
    )
