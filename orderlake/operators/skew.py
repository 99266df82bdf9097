"""Join and repartitioning helpers that mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.names import quoted

BROADCAST_ROWS = 500_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a lookup table with one row per key, using null-safe equality.

    Use this with an aggregate instead of a window partitioned by the keys. A window sends all rows
    of a key to one task, whereas adaptive query execution (AQE) splits skewed join partitions. AQE
    does so only if neither side reuses an earlier shuffle, which null-safe join keys guarantee.
    """
    aliases = {name: f"_key_{index}" for index, name in enumerate(keys)}
    join_condition = [
        F.col(quoted(name)).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def limit_broadcast_by_row_count(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a stored table has too many rows to broadcast.

    Spark decides by file size, but a million similar paths compress to almost nothing in Parquet.
    """
    return df.hint("merge") if df.count() > BROADCAST_ROWS else df


def repartition_for_fanout(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distribute rows across all shuffle partitions before an operation that multiplies them.

    An explicit partition count stops AQE from coalescing the partitions while they are still small.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *map(quoted, columns))
