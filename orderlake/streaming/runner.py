"""Helpers for starting streaming queries and running batch jobs on their micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.operators.columns import with_source_file
from orderlake.schema import landed_line_schema
from orderlake.session import preferring
from orderlake.sources.sizing import SPLIT_SETTINGS
from orderlake.sources.writers import MANY_PARTITIONS_SETTINGS

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming query.

    ``checkpoint`` is a shared directory for offsets and state; reusing it resumes the query.
    With ``available_now``, the query processes all available data and stops, like a scheduled job.
    """

    checkpoint: str
    available_now: bool = False

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, restoring the session configuration afterwards."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.available_now:
            writer = writer.trigger(availableNow=True)
        with preferring(spark, MANY_PARTITIONS_SETTINGS | SPLIT_SETTINGS):
            return writer.start()

    def start_batches(self, df: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Start a query that passes each batch and its ID to ``write_batch`` at least once."""
        return self.start(df.sparkSession, df.writeStream.foreachBatch(write_batch))


def stream_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream raw lines with their ``file_path`` from the Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(landed_line_schema()).option(
        "recursiveFileLookup", True
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return with_source_file(reader.parquet(path))


def batch_time() -> Column:
    """Return the micro-batch timestamp in UTC; a replayed batch keeps its original timestamp."""
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast(
        "timestamp_ntz"
    )
