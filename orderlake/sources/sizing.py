"""Scale the number of tasks to the size of a step's input tables.

Order lines take about 20x their Parquet size in memory. With Spark's default 128 MB splits and a
fixed number of shuffle partitions, every sort and aggregation of a large table would spill.
"""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame

from orderlake.session import preferring

# Up to this size, the plan with the fewest jobs is fastest regardless of shuffle volume.
SMALL_TABLE_BYTES = 32 << 20
TASK_BYTES = 8 << 20

SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": TASK_BYTES,
    "spark.sql.files.openCostInBytes": TASK_BYTES // 128,
}
# Parquet files can be split only at row group boundaries.
_FILE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": TASK_BYTES,
}
# The JVM won't JIT-compile methods above this size, so generated code for wide rows would be interpreted.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": 8000}
_UNKNOWN_SIZE = 2**63 - 1


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest source table from plan statistics, without reading data."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def is_large(df: DataFrame) -> bool:
    """Return whether the input is large enough to justify an extra scan to reduce shuffling."""
    return estimate_source_bytes(df) > SMALL_TABLE_BYTES


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Estimate the shuffle partitions needed, using the session's setting as the minimum."""
    configured_partitions = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(configured_partitions, 2 * estimate_source_bytes(df) // TASK_BYTES)


def task_sizing(df: DataFrame) -> AbstractContextManager:
    """Return a context manager that gives large inputs more, smaller tasks and compact output files."""
    if not is_large(df):
        return nullcontext()
    shuffle_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": estimate_shuffle_partitions(
            df
        )
    }
    return preferring(
        df.sparkSession,
        SPLIT_SETTINGS | _FILE_SETTINGS | _CODEGEN_SETTINGS | shuffle_settings,
    )
