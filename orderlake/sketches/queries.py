"""Approximate queries that run on a directory of archived tables."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.periods import REPORTING_SPAN
from orderlake.sketches import estimates
from orderlake.sources.readers import read_table

# Raw fields that jobs use as grouping, join or partition keys.
KEY_FIELDS = ("customer_id", "order_id", "order_date", "city", "product_id")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, how many customers ordered in the last 5, 15 and 30 days."""
    return estimates.estimate_active_customers(
        read_table(spark, data_dir, "order_lines"), REPORTING_SPAN
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount quantiles per sub-category, for use as outlier thresholds."""
    return estimates.estimate_amount_quantiles(
        read_table(spark, data_dir, "order_lines")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for 1% or more of the landed rows and could cause data skew."""
    return estimates.find_heavy_hitters(
        read_table(spark, data_dir, "order_lines"), KEY_FIELDS
    )


def approx_sales_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, as a dry run, how many rows the next golden sales load would append per month."""
    history = read_table(spark, data_dir, "order_history")
    return estimates.estimate_pending_headers(
        read_table(spark, data_dir, "order_lines"), history
    )
