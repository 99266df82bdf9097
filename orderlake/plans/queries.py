"""Queries that run the lake's jobs against a directory of archived tables.

Each query creates a new lake in the shared directory, runs one job and returns the stored output.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.lines import select_order_headers, parse_lines
from orderlake.operators.columns import snake_case_columns
from orderlake.operators.skew import join_lookup
from orderlake.periods import NEXT_RUN_TIME, RESTATED_SPAN, RUN_DATE, RUN_TIME
from orderlake.plans import silver
from orderlake.plans.erasure import erase_expired_customers
from orderlake.plans.increment import run_increment
from orderlake.plans.layout import Lake
from orderlake.plans.restore import (
    create_empty_lake,
    read_extract,
    restore_bronze,
    restore_golden_sales,
    restore_landing,
    restore_silver,
)
from orderlake.schema import (
    DATE_PARTS,
    FIELDS,
    GOLDEN_SALES_SCHEMA,
    ORDER_HEADER_COLUMNS,
    PROVENANCE_COLUMNS,
)
from orderlake.sources.readers import read_table
from orderlake.sources.tables import ParquetTable
from orderlake.sources.workspace import materialize, new_temp_path

# Maps each archived extract to the time of the run that ingests it.
_EXTRACT_RUN_TIMES = {"order_lines": RUN_TIME, "order_lines_next": NEXT_RUN_TIME}


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from bronze: deduplicate rows, normalize column names and parse values."""
    lake = create_empty_lake(spark)
    restore_bronze(lake, data_dir, RUN_TIME)
    silver.load_silver(lake.bronze, lake.silver, RUN_TIME)
    return lake.silver.read().select(*FIELDS, "file_id", *DATE_PARTS)


def partition_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by day and read back only the first quarter of 2024."""
    quarter_df = silver.read_quarter(
        _build_partitioned_silver(spark, data_dir), 2024, 1
    )
    return quarter_df.select("row_id", "order_id", "file_id", *DATE_PARTS)


def silver_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an extract with a new column and read the table back with the merged schema."""
    table = _build_partitioned_silver(spark, data_dir)
    extract = read_extract(spark, data_dir, "order_lines_next")
    silver_df = silver.append_extract(extract, table, NEXT_RUN_TIME)
    return silver_df.select("row_id", "order_id", "order_date", "file_id", "discount")


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into silver and return the quarantined lines with their failure reasons."""
    quarantine = ParquetTable(spark, new_temp_path(spark, "quarantine"))
    lines = read_extract(spark, data_dir)
    silver.load_silver_with_quarantine(
        lines, create_empty_lake(spark).silver, quarantine, RUN_TIME
    )
    checked_columns = ("order_id", "customer_id", "order_date", "ship_date", "sales")
    return quarantine.read().select("row_id", "file_id", *checked_columns, "reasons")


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next extract into a silver table keyed by ``row_id``."""
    table = create_empty_lake(spark).silver
    null_key_table = ParquetTable(spark, new_temp_path(spark, "unkeyed"))
    for name, run_time in _EXTRACT_RUN_TIMES.items():
        silver.upsert_lines(
            read_extract(spark, data_dir, name), table, null_key_table, run_time
        )
    return silver.with_upsert_action(table.read(), NEXT_RUN_TIME).select(
        *FIELDS, "file_id", "action"
    )


def silver_window_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the date range restated by the next extract, preserving the rest of silver."""
    table = _build_partitioned_silver(spark, data_dir)
    extract = read_extract(spark, data_dir, "order_lines_next")
    silver.overwrite_date_span(extract, table, RESTATED_SPAN, NEXT_RUN_TIME)
    return table.read().select("row_id", "order_id", "order_date", "sales", "file_id")


def _build_partitioned_silver(spark: SparkSession, data_dir: str) -> ParquetTable:
    table = create_empty_lake(spark).silver
    restore_silver(table, data_dir, RUN_TIME)
    return table
