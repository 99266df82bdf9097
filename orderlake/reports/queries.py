"""Sales and shipping report queries that run on a directory of archived tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.periods import REPORTING_SPAN, RUN_DATE, Span
from orderlake.reports import baskets, sales, shipping
from orderlake.sources.readers import read_table
from orderlake.sources.tables import ParquetTable
from orderlake.sources.workspace import new_temp_path

# The golden sales history starts earlier than the current extract.
HISTORY_SPAN = Span(date(2023, 7, 1), REPORTING_SPAN.last)


def daily_sales_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per sub-category with trailing 5, 15 and 30 day totals."""
    return sales.trailing_sales(
        read_table(spark, data_dir, "order_lines"), REPORTING_SPAN
    )


def monthly_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the golden table of monthly sales by country, segment and category."""
    mart = ParquetTable(spark, f"{new_temp_path(spark, 'lake')}/golden/monthly_sales")
    mart.overwrite(sales.monthly_sales(read_table(spark, data_dir, "order_lines")))
    return mart.read()


def top_recent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's ten best-selling products of the last 30 days."""
    recent_span = Span(RUN_DATE, RUN_DATE).extended_back(30)
    return sales.best_sellers(
        read_table(spark, data_dir, "order_lines"), recent_span, limit=10
    )


def recency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line and customer counts for the last 5 to 365 days by country and segment."""
    lines = read_table(spark, data_dir, "order_lines")
    return sales.recency_subtotals(
        lines, ["country", "segment"], [5, 15, 30, 90, 365], RUN_DATE
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of two to four products that are frequently ordered together."""
    return baskets.product_sets(read_table(spark, data_dir, "order_lines"))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-to-shipment lead times in days by shipment mode and city."""
    return shipping.lead_times(read_table(spark, data_dir, "order_history"))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of orders placed but not yet shipped."""
    return shipping.daily_backlog(
        read_table(spark, data_dir, "order_history"), HISTORY_SPAN
    )
