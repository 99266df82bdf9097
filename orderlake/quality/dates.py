"""Data quality checks for order dates and the date partitions derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.lines import deduplicate_lines, parse_lines
from orderlake.operators.calendar import fill_missing_days
from orderlake.periods import Span
from orderlake.schema import DATE_PARTS
from orderlake.sources.workspace import materialize

OVERSIZE_FACTOR = 3
VOLUME_TOLERANCE = 2


def partition_sizes(lines: DataFrame) -> DataFrame:
    """Count lines per silver date partition and flag partitions far larger than the median."""
    # Aggregate by the raw date string first, so only a few hundred values need parsing.
    raw_date_counts = (
        deduplicate_lines(lines, F.col("order_date")).groupBy("order_date").count()
    )
    undated_count = F.when(F.isnull("order_date"), F.col("count")).otherwise(0)
    sizes = materialize(
        parse_lines(raw_date_counts)
        .groupBy(*DATE_PARTS)
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(undated_count).alias("undated_lines"),
        )
    )
    size = F.col("line_count")
    total, median = map(F.lit, sizes.agg(F.sum(size), F.median(size)).first())
    return sizes.withColumns(
        {"share": size / total, "oversized": size > OVERSIZE_FACTOR * median}
    )


def check_daily_volume(lines: DataFrame, span: Span) -> DataFrame:
    """Compare each day's line count with the same weekday's median over the previous four weeks."""
    counts = deduplicate_lines(lines, "order_date").groupBy("order_date").count()
    daily_counts = fill_missing_days(counts, [], "order_date", span.extended_back(28))
    weekday_window = Window.partitionBy(F.dayofweek("order_date")).orderBy("order_date")
    prior_counts = F.sort_array(
        F.collect_list("count").over(weekday_window.rowsBetween(-4, -1))
    )
    count = F.col("count")
    expected = F.col("expected")
    status = (
        F.when(count > expected * VOLUME_TOLERANCE, "high")
        .when(count < expected / VOLUME_TOLERANCE, "low")
        .otherwise("ok")
    )
    return (
        daily_counts.withColumn(
            "expected", (F.get(prior_counts, 1) + F.get(prior_counts, 2)) / 2
        )
        .filter(F.col("order_date") >= span.first)
        .select(
            "order_date", count.alias("line_count"), expected, status.alias("verdict")
        )
    )
