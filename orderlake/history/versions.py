"""Snapshots, version history and run audits for the append-only golden sales table."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_timestamp
from orderlake.operators.skew import join_lookup
from orderlake.schema import DATE_PARTS, ORDER_HEADER_COLUMNS


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's distinct headers from the last run that appended it by ``as_of``."""
    headers = history.dropna(subset="order_id").select(
        *ORDER_HEADER_COLUMNS, "execution_datetime"
    )
    headers = headers.filter(F.col("execution_datetime") <= utc_timestamp(as_of))
    latest_runs = headers.groupBy("order_id").agg(
        F.max("execution_datetime").alias("execution_datetime")
    )
    return join_lookup(
        headers.distinct(), latest_runs, ["order_id", "execution_datetime"], "left_semi"
    )


def build_version_periods(history: DataFrame) -> DataFrame:
    """Return each distinct order header with its version number and validity period."""
    headers = (
        history.dropna(subset="order_id")
        .groupBy(*ORDER_HEADER_COLUMNS)
        .agg(F.min("execution_datetime").alias("valid_from"))
    )
    # Each window partition has at most one row per run, however many headers the order has.
    order_window = Window.partitionBy("order_id").orderBy("valid_from")
    periods = (
        headers.select("order_id", "valid_from")
        .distinct()
        .withColumn("version_no", F.row_number().over(order_window))
        .withColumn("valid_to", F.lead("valid_from").over(order_window))
    )
    versions = join_lookup(headers, periods, ["order_id", "valid_from"], "inner")
    return versions.select(
        *ORDER_HEADER_COLUMNS, "version_no", "valid_from", "valid_to"
    )


def audit_runs(history: DataFrame) -> DataFrame:
    """Count each run's appended, new and duplicate rows, partitions touched and cumulative rows."""
    run_col = "execution_datetime"
    appended_counts = (
        history.groupBy(run_col, *DATE_PARTS)
        .count()
        .groupBy(run_col)
        .agg(
            F.sum("count").alias("rows_appended"),
            F.count("*").alias("partitions_touched"),
        )
    )
    first_runs = history.groupBy(*ORDER_HEADER_COLUMNS).agg(
        F.min(run_col).alias(run_col)
    )
    new_counts = first_runs.groupBy(run_col).agg(F.count("*").alias("new_headers"))
    runs = appended_counts.join(new_counts, run_col, "left").fillna({"new_headers": 0})
    return runs.select(
        run_col,
        "rows_appended",
        "new_headers",
        (F.col("rows_appended") - F.col("new_headers")).alias("repeated_rows"),
        "partitions_touched",
        # The unpartitioned window is safe because its input has only one row per run.
        F.sum("rows_appended").over(Window.orderBy(run_col)).alias("total_rows"),
    )
