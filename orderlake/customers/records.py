"""Master records and change history for customer name, segment and country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.lines import deduplicate_lines, select_typed_columns
from orderlake.operators.dedup import latest_per_key
from orderlake.schema import CUSTOMER_ATTRIBUTES, CUSTOMER_KEY


def build_master_records(lines: DataFrame) -> DataFrame:
    """Return one row per customer id with the latest non-null value of each attribute."""
    customer_lines = lines.dropna(subset="customer_id")
    variants = (
        deduplicate_lines(customer_lines, *CUSTOMER_KEY, "order_date", "file_id")
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.max(F.struct("order_date", "file_id")).alias("seen"),
            F.count("*").alias("lines"),
        )
    )

    def latest_non_null(name: str) -> Column:
        return F.max(F.when(F.isnotnull(name), F.struct("seen", name)))[name].alias(
            name
        )

    return variants.groupBy("customer_id").agg(
        *map(latest_non_null, CUSTOMER_ATTRIBUTES),
        F.count("*").alias("variants"),
        F.sum("lines").alias("line_count"),
    )


def build_attribute_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer attributes, without gaps or overlaps."""
    daily_key = ["customer_id", "valid_from"]
    typed_lines = select_typed_columns(lines, *CUSTOMER_KEY, "order_date", "file_id")
    typed_lines = typed_lines.withColumnRenamed("order_date", "valid_from")
    daily_states = latest_per_key(
        typed_lines.dropna(subset=daily_key),
        daily_key,
        ["file_id", *CUSTOMER_ATTRIBUTES],
    )

    # Skew is bounded: each window partition has at most one row per calendar day.
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    state = F.struct(*CUSTOMER_ATTRIBUTES)
    return (
        daily_states.withColumn(
            "changed", ~state.eqNullSafe(F.lag(state).over(customer_window))
        )
        .filter("changed")
        .select(
            *CUSTOMER_KEY,
            "valid_from",
            F.lead("valid_from").over(customer_window).alias("valid_to"),
        )
    )
