"""Customer queries that run on a directory of archived tables."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.customers import activity, identity, records
from orderlake.periods import REPORTING_SPAN, RUN_DATE
from orderlake.sources.readers import read_table


def customer_master_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate each customer's attribute variants into one current master record."""
    return records.build_master_records(read_table(spark, data_dir, "order_lines"))


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the name, segment and country history lost when golden customer is overwritten."""
    return records.build_attribute_history(read_table(spark, data_dir, "order_lines"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by a shared name and postal code."""
    return identity.resolve_customer_identities(
        read_table(spark, data_dir, "order_lines")
    )


def customer_distinct_order_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's distinct orders (not lines) in the last 5, 15 and 30 days."""
    return activity.count_orders_by_recency(
        read_table(spark, data_dir, "order_lines"), RUN_DATE
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    return activity.compute_rfm_scores(
        read_table(spark, data_dir, "order_lines"), RUN_DATE
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's new customers who order again in later months."""
    return activity.compute_cohort_retention(
        read_table(spark, data_dir, "order_lines"), REPORTING_SPAN
    )
