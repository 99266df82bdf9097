"""Cluster rows by output partition before a write, without shuffling those already clustered.

Order lines mostly arrive in date order, so a file holds large fragments of a few days plus some
late-arriving lines from many others. Row counts per file and partition tell the two apart. If the
input is unordered, every row is shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.keys import hash64
from orderlake.operators.dedup import resolve_duplicate_keys
from orderlake.sources.sizing import is_large, task_sizing
from orderlake.sources.workspace import materialized
from orderlake.sources.writers import cluster_by_partition

ROWS_PER_FILE = 10_000
# When several files cover the same days, none holds the majority of a day. Their smaller fragments
# also skip the shuffle, as long as no source file is split into more than this many chunks.
CHUNKS_PER_SOURCE = 250
ROWS_PER_CHUNK = 1_000

Transform = Callable[[DataFrame], DataFrame]

_SOURCE_FILE_COLUMN = "_source_file"


@contextmanager
def gathered(rows: DataFrame, partition_by: Sequence[str]) -> Iterator[DataFrame]:
    """Yield any DataFrame clustered for a partitioned write; valid only inside the block."""
    if partition_by and is_large(rows):
        with task_sizing(rows), materialized(rows) as materialized_df:
            yield _cluster_small_fragments(
                _with_source_file(materialized_df), partition_by
            )
    else:
        yield cluster_by_partition(rows, partition_by)


def gather_scan(scan_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster like :func:`gathered` without materializing; only file scans avoid a full shuffle."""
    if can_gather(scan_df, partition_by):
        return _cluster_small_fragments(_with_source_file(scan_df), partition_by)
    return cluster_by_partition(scan_df, partition_by)


def gather_resolved_scan(
    scan_df: DataFrame,
    partition_by: Sequence[str],
    keys: Sequence[str],
    resolve: Transform,
    postprocess: Transform,
) -> DataFrame:
    """Cluster ``postprocess(resolve(scan_df))`` like :func:`gather_scan`.

    The scan must satisfy :func:`can_gather`. See :func:`resolve_duplicate_keys` for ``resolve``.
    ``postprocess`` must be a row-wise transform that passes unknown columns through. Resolved rows
    no longer have a source file, so they are always shuffled.
    """

    def resolve_and_clear_source(rows: DataFrame) -> DataFrame:
        return resolve(rows.drop(_SOURCE_FILE_COLUMN)).withColumn(
            _SOURCE_FILE_COLUMN, F.lit(None).cast("long")
        )

    tagged_df = _with_source_file(scan_df)
    rows = postprocess(
        resolve_duplicate_keys(tagged_df, keys, resolve_and_clear_source)
    )
    return _cluster_small_fragments(rows, partition_by, counted=postprocess(tagged_df))


def can_gather(scan_df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether the write is partitioned and the scan is large and exposes file metadata."""
    return bool(partition_by) and is_large(scan_df) and _has_file_metadata(scan_df)


def _has_file_metadata(rows: DataFrame) -> bool:
    try:
        rows.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True


def _with_source_file(scan_df: DataFrame) -> DataFrame:
    return scan_df.withColumn(
        _SOURCE_FILE_COLUMN, F.xxhash64(F.col("_metadata.file_path"))
    )


def _cluster_small_fragments(
    rows: DataFrame, partition_by: Sequence[str], counted: DataFrame | None = None
) -> DataFrame:
    """Shuffle only small fragments, where a fragment is one source file's rows for one partition.

    A fragment skips the shuffle if it is large or holds the majority of its partition. Sizes are
    computed from ``rows``, or from ``counted``, a cheaper approximation of them, if given.
    """
    partition_hash = hash64(partition_by)
    sizes_df = (
        (rows if counted is None else counted)
        .groupBy(_SOURCE_FILE_COLUMN, partition_hash.alias("folder"))
        .count()
    )
    sizes_df = sizes_df.withColumn(
        "total", F.sum("count").over(Window.partitionBy("folder"))
    )
    sizes_df = sizes_df.withColumn(
        "in_source", F.sum("count").over(Window.partitionBy(_SOURCE_FILE_COLUMN))
    )
    meets_chunk_size = (
        f"count >= greatest({ROWS_PER_CHUNK}, in_source / {CHUNKS_PER_SOURCE})"
    )
    sizes_df = sizes_df.filter(
        f"count >= {ROWS_PER_FILE} OR 2 * count > total OR {meets_chunk_size}"
    )
    # Small enough to broadcast: one hash per output file.
    large_fragments_df = F.broadcast(
        sizes_df.select(F.xxhash64(_SOURCE_FILE_COLUMN, "folder").alias("_stretch"))
    )
    rows = rows.withColumn("_stretch", F.xxhash64(_SOURCE_FILE_COLUMN, partition_hash))
    clustered_df = rows.filter(F.isnotnull(_SOURCE_FILE_COLUMN)).join(
        large_fragments_df, "_stretch", "semi"
    )
    in_large_fragment = (
        rows["_stretch"] == large_fragments_df["_stretch"]
    ) & F.isnotnull(_SOURCE_FILE_COLUMN)
    unclustered_df = rows.join(large_fragments_df, in_large_fragment, "anti").drop(
        "_stretch", _SOURCE_FILE_COLUMN
    )
    return clustered_df.drop("_stretch", _SOURCE_FILE_COLUMN).union(
        cluster_by_partition(unclustered_df, partition_by)
    )
