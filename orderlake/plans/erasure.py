"""Data retention: delete expired customers without rebuilding the lake."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.arguments import check_type
from orderlake.functions.names import quoted
from orderlake.functions.text import is_blank
from orderlake.operators.merge import OBSOLETE, replace_rows
from orderlake.operators.recency import is_recent
from orderlake.plans.layout import Lake
from orderlake.schema import RAW_NAMES
from orderlake.sources.sizing import task_sizing
from orderlake.sources.tables import ParquetTable
from orderlake.sources.workspace import materialized


def find_expired_customers(
    silver_df: DataFrame, run_date: date, retention_days: int
) -> DataFrame:
    """Return the customer IDs whose latest order date is older than the retention period.

    Blank IDs never expire.
    """
    with_id_df = silver_df.filter(~is_blank(F.col("customer_id")))
    latest_df = with_id_df.groupBy("customer_id").agg(
        F.max("order_date").alias("latest")
    )
    return latest_df.filter(~is_recent("latest", run_date, retention_days)).select(
        "customer_id"
    )


def erase_expired_customers(lake: Lake, run_date: date, retention_days: int) -> None:
    """Delete all rows of expired customers, and the orders that belong only to them.

    Only affected partitions are rewritten, and no copy of a deleted row remains in the four tables
    or the incremental counts. Silver is the input to :func:`find_expired_customers` and is updated
    last and atomically, so an interrupted erasure can be completed by rerunning it. Landing files
    and quarantined records are not modified: while the files exist, a full run restores the
    deleted customers.
    """
    check_type("run_date", run_date, date)
    check_type("retention_days", retention_days, int)
    if retention_days < 0:
        raise ValueError(f"retention_days must not be negative; got {retention_days}")
    lines = lake.silver.read()
    expired_df = find_expired_customers(lines, run_date, retention_days)
    with task_sizing(lines), materialized(expired_df) as customers:
        flagged_df = _mark_obsolete_rows(
            lines.dropna(subset="order_id"), "customer_id", customers
        )
        orders = flagged_df.groupBy("order_id").agg(
            F.bool_and(OBSOLETE).alias(OBSOLETE)
        )
        with materialized(orders.filter(OBSOLETE).select("order_id")) as orders:
            _delete_matching_rows(lake.golden_sales, "order_id", orders)
        for table in (lake.golden_customer, lake.state.counts, lake.state.added_counts):
            _delete_matching_rows(table, "customer_id", customers)
        _delete_matching_rows(lake.bronze, RAW_NAMES["customer_id"], customers)
        _delete_matching_rows(lake.silver, "customer_id", customers)


def _delete_matching_rows(
    table: ParquetTable, key_column: str, keys_df: DataFrame
) -> None:
    if table.exists():
        replace_rows(table, _mark_obsolete_rows(table.read(), key_column, keys_df))


def _mark_obsolete_rows(
    df: DataFrame, key_column: str, keys_df: DataFrame
) -> DataFrame:
    """Flag rows as obsolete where ``key_column`` matches one of the keys, which must be unique."""
    lookup_df = keys_df.toDF("_listed")
    joined_df = df.join(
        lookup_df, F.col(quoted(key_column)) == F.col("_listed"), "left"
    )
    return joined_df.withColumn(OBSOLETE, F.isnotnull("_listed")).drop("_listed")
