"""Ranking and running totals that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.skew import join_lookup
from orderlake.sources.workspace import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark pushes limits of up to 1,000 below the shuffle, so even a very large group shuffles at
    most ``limit`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add an exclusive running sum of ``weight`` per group; ``order_by`` must be unique in a group.

    A plain window would sort each group in one task. Instead, rows are range-partitioned and summed
    per partition, and only the partition totals go through a window over the whole group.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight}
        )
    )

    def sum_preceding(window) -> Column:
        return F.sum("_weight").over(window) - F.col("_weight")

    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn(
            "_offset", sum_preceding(Window.partitionBy(*keys).orderBy("_range"))
        )
        .drop("_weight")
    )
    local_sum = sum_preceding(Window.partitionBy(*keys, "_range").orderBy(*order_by))
    return (
        join_lookup(partitioned_df, offsets_df, [*keys, "_range"], "inner")
        .withColumn(output_column, F.col("_offset") + local_sum)
        .drop("_range", "_weight", "_offset")
    )
