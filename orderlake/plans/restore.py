"""Restore a lake from archived tables, for trial runs of a job or for disaster recovery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.lines import parse_lines
from orderlake.operators.columns import with_run_time, with_source_file
from orderlake.operators.dedup import drop_repeats
from orderlake.plans.bronze import to_bronze
from orderlake.plans.layout import Lake
from orderlake.plans.silver import rebuild_silver_from_extract
from orderlake.schema import RAW_NAMES
from orderlake.sources.landing import write_landing
from orderlake.sources.readers import read_table
from orderlake.sources.tables import ParquetTable
from orderlake.sources.workspace import new_temp_path


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake at a temporary path in the shared directory."""
    return Lake.at(spark, new_temp_path(spark, "lake"))


def read_extract(
    spark: SparkSession, data_dir: str, name: str = "order_lines"
) -> DataFrame:
    """Read the raw lines of an archived extract, adding each row's source ``file_path``."""
    return with_source_file(read_table(spark, data_dir, name))


def restore_landing(lake: Lake, data_dir: str, name: str = "order_lines") -> None:
    """Write an archived extract to the landing directory as CSV files with the raw header."""
    write_landing(read_table(lake.bronze.spark, data_dir, name), lake.landing)


def restore_bronze(lake: Lake, data_dir: str, run_time: datetime) -> None:
    """Restore the bronze table from the archived ``order_lines``, using the raw column names."""
    records = read_extract(lake.bronze.spark, data_dir).withColumnsRenamed(RAW_NAMES)
    lake.bronze.overwrite(to_bronze(records, run_time))


def restore_silver(silver: ParquetTable, data_dir: str, run_time: datetime) -> None:
    """Restore a silver table from the archived ``order_lines``."""
    raw_df = read_table(silver.spark, data_dir, "order_lines")
    source_path = F.lit(f"{data_dir}/order_lines.parquet")

    def parse_with_metadata(lines: DataFrame) -> DataFrame:
        return with_run_time(
            parse_lines(lines).withColumn("file_path", source_path), run_time
        )

    rebuild_silver_from_extract(
        raw_df, silver, raw_df.columns, drop_repeats, parse_with_metadata
    )


def restore_golden_sales(lake: Lake, data_dir: str) -> None:
    """Restore the golden sales table from the archived ``order_history``."""
    history = read_table(lake.golden_sales.spark, data_dir, "order_history")
    lake.golden_sales.overwrite_scan(history)
