"""Data quality checks for landing files: load audits, late arrivals and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from orderlake.functions.numbers import sum_or_zero
from orderlake.lines import deduplicate_lines, typed
from orderlake.operators.containment import find_first_supersets
from orderlake.operators.dedup import resolve_duplicate_keys, with_fingerprint
from orderlake.schema import FIELDS
from orderlake.sources.workspace import materialize

_LOSS_COUNTS = {
    "order_date": "bad_order_dates",
    "ship_date": "bad_ship_dates",
    "sales": "bad_amounts",
}


def audit_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Count landed rows, removed duplicates and parse failures for each listed or loaded file."""
    line_counts = (
        with_fingerprint(lines)
        .groupBy("file_id", *FINGERPRINT_COLUMNS, *_LOSS_COUNTS)
        .count()
    )
    parse_failures = [
        (F.count(field) - F.count(typed(field))).alias(name)
        for field, name in _LOSS_COUNTS.items()
    ]
    file_stats = line_counts.groupBy("file_id").agg(
        F.sum("count").alias("landed_rows"),
        F.count("*").alias("silver_rows"),
        F.sum(F.col("count") - 1).alias("repeats_removed"),
        *parse_failures,
        sum_or_zero(typed("sales")).alias("amount"),
    )
    return (
        listing.select("file_id", "file_name")
        .join(file_stats, "file_id", "full")
        .fillna(0)
    )


def deduplicate_across_files(lines: DataFrame) -> DataFrame:
    """Deduplicate lines across files, adding each line's first file ID, file count and row count."""

    def merge_duplicates(df: DataFrame) -> DataFrame:
        per_file = df.groupBy(*FIELDS, "file_id").count()
        return per_file.groupBy(*FIELDS).agg(
            F.min("file_id").alias("first_file_id"),
            F.count("*").alias("file_count"),
            F.sum("count").alias("copies"),
        )

    def annotate_unique_rows(df: DataFrame) -> DataFrame:
        count_exprs = ("1L AS file_count", "1L AS copies")
        return df.selectExpr(*FIELDS, "file_id AS first_file_id", *count_exprs)

    return resolve_duplicate_keys(lines, FIELDS, merge_duplicates, annotate_unique_rows)


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find files whose lines are a subset of an earlier file's, along with the earliest match."""
    fingerprints = lines.select(F.col("file_id").alias("set_id"), *fingerprint(FIELDS))
    fingerprints = materialize(fingerprints.distinct())
    line_counts = fingerprints.groupBy("set_id").count()
    return (
        find_first_supersets(fingerprints, FINGERPRINT_COLUMNS)
        .join(line_counts.toDF("set_id", "line_count"), "set_id")
        .join(line_counts.toDF("superset_id", "original_count"), "superset_id")
        .select(
            F.col("set_id").alias("file_id"),
            F.col("superset_id").alias("original_file_id"),
            "line_count",
            (F.col("line_count") == F.col("original_count")).alias("is_complete"),
        )
    )


def arrival_delays(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Count lines by days between order date and landing date, with the cumulative share."""
    deduped_df = deduplicate_lines(lines, "file_id", F.col("order_date"))
    delays = (
        deduped_df.groupBy("file_id", "order_date")
        .count()
        .join(listing, "file_id")
        .groupBy(
            F.datediff(F.to_date("landed_at"), typed("order_date")).alias("delay_days")
        )
        .agg(F.sum("count").alias("line_count"), F.count("*").alias("file_count"))
        .dropna(subset="delay_days")
    )
    # Unpartitioned windows are safe here: the input has only one row per distinct delay in days.
    running_window = Window.orderBy("delay_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("line_count").over(running_window) / F.sum("line_count").over(
        total_window
    )
    return delays.withColumn("cumulative_share", share)
