"""Previews of each layer, computed from a directory of archived tables without writing output."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.lines import deduplicate_lines, select_order_headers, parse_lines
from orderlake.operators.dedup import drop_repeats, resolve_duplicate_keys
from orderlake.operators.delta import distinct_difference
from orderlake.periods import RUN_DATE, RUN_TIME
from orderlake.plans.bronze import to_bronze
from orderlake.plans.golden_customer import to_golden_customer
from orderlake.schema import CUSTOMER_KEY
from orderlake.sources.readers import read_table


def bronze_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed line with the run time and its bronze partition columns."""
    return to_bronze(read_table(spark, data_dir, "order_lines"), RUN_TIME)


def silver_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated lines with dates and amounts parsed as in silver."""
    lines = read_table(spark, data_dir, "order_lines")
    return parse_lines(resolve_duplicate_keys(lines, lines.columns, drop_repeats))


def gold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order headers of the landed lines."""
    return select_order_headers(
        parse_lines(read_table(spark, data_dir, "order_lines"))
    ).distinct()


def gold_sales_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order headers that the next load would append to the golden sales history."""
    headers = select_order_headers(
        parse_lines(read_table(spark, data_dir, "order_lines"))
    )
    return distinct_difference(headers, read_table(spark, data_dir, "order_history"))


def gold_customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's order lines in the last 5, 15 and 30 days and in total."""
    lines = deduplicate_lines(
        read_table(spark, data_dir, "order_lines"), *CUSTOMER_KEY, "order_date"
    )
    return to_golden_customer(lines, RUN_DATE)
