"""Differences between two tables. Columns are matched by name, and comparisons are null-safe."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.names import quoted
from orderlake.operators.columns import require_columns
from orderlake.operators.skew import repartition_for_fanout

COPIES_PER_BLOCK = 100_000


def count_copies_per_side(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return each distinct row of either table with its ``new_copies`` and ``old_copies`` counts.

    This needs a single shuffle, with duplicates combined map-side. Deduplicating both sides and
    joining them on null-safe keys would shuffle each side twice.
    """
    old_df = require_columns(old_df, new_df.columns)
    union_df = new_df.withColumn("_new", F.lit(True)).unionByName(
        old_df.withColumn("_new", F.lit(False))
    )
    return union_df.groupBy(*map(quoted, new_df.columns)).agg(
        F.count_if("_new").alias("new_copies"),
        F.count_if(~F.col("_new")).alias("old_copies"),
    )


def distinct_difference(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``new_df`` that are not in ``old_df``."""
    return require_columns(
        count_copies_per_side(new_df, old_df).filter("old_copies = 0"), new_df.columns
    )


def multiset_difference(
    new_df: DataFrame, old_df: DataFrame, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Return max(n - m, 0) copies of a row that occurs n times in ``new_df`` and m in ``old_df``.

    ``exceptAll`` returns the same rows but replicates all copies of a row in one task's memory.
    This replicates them in blocks that are distributed across the cluster.
    """
    count_diff = F.col("new_copies") - F.col("old_copies")
    blocks_df = (
        count_copies_per_side(new_df, old_df)
        .filter(count_diff > 0)
        .withColumn(
            "_done", F.explode(F.sequence(F.lit(0), count_diff - 1, F.lit(block)))
        )
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(F.lit(block), count_diff - F.col("_done"))
    )
    exploded_df = repartition_for_fanout(
        blocks_df, [*new_df.columns, "_done"]
    ).withColumn("_copy", F.explode(copy_indices))
    return require_columns(exploded_df, new_df.columns)
