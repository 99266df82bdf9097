"""Lineage and reconciliation of golden sales against its source order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.lines import select_order_headers, parse_lines
from orderlake.operators.delta import count_copies_per_side
from orderlake.operators.skew import join_lookup
from orderlake.schema import ORDER_HEADER_COLUMNS


def trace_header_lineage(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Summarize the source rows and landing files of each distinct order header."""
    lineage = (
        select_order_headers(parse_lines(lines), "file_id")
        .groupBy(*ORDER_HEADER_COLUMNS)
        .agg(
            F.count("*").alias("source_rows"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
    )
    file_names = landing_files.select("file_id", "file_name").toDF(
        "first_file_id", "first_file_name"
    )
    return lineage.join(file_names, "first_file_id", "left").select(
        *lineage.columns, "first_file_name"
    )


def reconcile_headers(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Return the order headers found only in the source or only in golden sales, with a ``status``.

    A header missing from golden sales is ``not_loaded``. A header missing from the source is
    ``superseded`` if its order still exists there, and ``gone`` otherwise.
    """
    header_counts = count_copies_per_side(
        select_order_headers(parse_lines(lines)), history
    )
    unmatched = header_counts.filter("new_copies = 0 OR old_copies = 0")
    source_orders = (
        lines.select("order_id", F.lit(True).alias("in_source")).dropna().distinct()
    )
    status = (
        F.when(F.col("old_copies") == 0, "not_loaded")
        .when(F.col("in_source"), "superseded")
        .otherwise("gone")
    )
    joined = join_lookup(unmatched, source_orders, ["order_id"], "left")
    return joined.select(*ORDER_HEADER_COLUMNS, status.alias("status"))
