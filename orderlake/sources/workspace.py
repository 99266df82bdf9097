"""Temporary directories and intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import preferring
from orderlake.sources import files
from orderlake.sources.writers import get_hadoop_write_options

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_APP_FOLDER = f"orderlake-{uuid.uuid4().hex}"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Upstream shuffle files are never read again once a table is written, so executors can delete them.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's temporary directory, which is deleted on exit."""
    app_dir = f"{get_shared_folder(spark).rstrip('/')}/{_APP_FOLDER}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{app_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to an intermediate table that lasts until :func:`discard` or application exit.

    Unlike a cache, the table survives executor loss. Unlike ``checkpoint()``, it is columnar and
    gives the planner accurate size statistics, which Spark uses to choose broadcast joins.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "intermediate")
    with preferring(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**get_hadoop_write_options(spark, path)).parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`; they must not be read afterwards."""
    for table in tables:
        fs, hadoop_path = files.resolve_hadoop_path(
            table.sparkSession, _MATERIALIZED_PATHS.pop(table)
        )
        fs.delete(hadoop_path, True)


def materialize_and_discard(rows: DataFrame, *upstream_tables: DataFrame) -> DataFrame:
    """:func:`materialize` the rows, then :func:`discard` the tables they were derived from."""
    materialized_df = materialize(rows)
    discard(*upstream_tables)
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """:func:`materialize` the rows and delete them after the block, for long-running applications."""
    table = materialize(rows)
    try:
        yield table
    finally:
        discard(table)
