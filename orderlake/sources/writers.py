"""Writers for Parquet directories."""

import logging
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.arguments import check_choice, check_type
from orderlake.schema import DATE_PARTS
from orderlake.session import preferring
from orderlake.sources import files
from orderlake.sources.sizing import task_sizing

log = logging.getLogger(__name__)

WRITE_MODES = ("append", "overwrite", "ignore", "errorifexists")
MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Spark sizes tasks by bytes, but a few late-arriving lines across hundreds of days need one file per
# day. This setting spreads such a write over all cores instead of coalescing it into a single task.
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def write_parquet(
    rows: DataFrame, path: str, mode: str = "errorifexists", partitioned: bool = False
) -> None:
    """Write rows as Parquet, partitioned by ``year/month/day`` if requested and those columns exist.

    If the path exists, ``append`` adds the rows, ``overwrite`` replaces its contents, ``ignore``
    does nothing and ``errorifexists`` fails. A rejected write leaves the path unchanged.

    Raises:
        TypeError: if an argument has the wrong type.
        ValueError: if the mode is unknown, or the write would overwrite its own source.
    """
    check_type("rows", rows, DataFrame)
    check_type("path", path, str)
    check_type("partitioned", partitioned, bool)
    check_choice("mode", mode, WRITE_MODES)

    has_date_parts = set(DATE_PARTS) <= set(rows.columns)
    if partitioned and not has_date_parts:
        log.warning("writing %s unpartitioned: the rows lack year, month or day", path)
    save(rows, path, mode, DATE_PARTS if partitioned and has_date_parts else ())


def save(
    rows: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str],
    observation: Observation | None = None,
    cluster: bool = True,
) -> None:
    """Write a few evenly sized files per partition; ``overwrite`` replaces all partitions.

    ``observation`` receives the row count as its ``rows`` metric. The write tasks do the counting,
    so it needs no extra pass and stays exact if an upstream stage is retried. With ``cluster``
    disabled, each task writes its own rows without a shuffle.
    """
    if mode == "overwrite":
        check_not_overwriting_source(rows, path)
    rows = cluster_by_partition(rows, partition_by if cluster else ())
    if observation is not None:
        rows = rows.observe(observation, F.count("*").alias("rows"))
    writer = parquet_writer(rows, path, partition_by)
    settings = MANY_PARTITIONS_SETTINGS if partition_by else {}
    with task_sizing(rows), preferring(rows.sparkSession, settings):
        writer.option("partitionOverwriteMode", "static").mode(mode).save()


def cluster_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by partition so that tasks don't each write a small file to every partition.

    Unlike repartitioning, rebalancing splits skewed partitions that are too large for one task.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def parquet_writer(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a Parquet writer for the path; the caller sets the save mode."""
    options = get_hadoop_write_options(rows.sparkSession, path)
    return (
        rows.write.format("parquet")
        .partitionBy(*partition_by)
        .options(path=path, **options)
    )


def get_hadoop_write_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the Hadoop options for a single write to the path."""
    # A killed job leaves completed task output under _temporary/<attempt id>. With the default ID,
    # the next job would commit those files along with its own and duplicate the rows.
    options = {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}
    if files.qualify_path(spark, path).startswith("file:"):
        # Parquet pages have their own checksums, so skip the .crc sidecar files on mounted disks.
        options["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
        options["fs.file.impl.disable.cache"] = "true"
    return options


def check_not_overwriting_source(rows: DataFrame, path: str) -> None:
    """Raise ``ValueError`` if the rows are read from the path: overwriting would destroy them."""
    if files.exists(rows.sparkSession, path) and files.reads_from_path(rows, path):
        raise ValueError(f"refusing to overwrite {path}, which the rows are read from")
