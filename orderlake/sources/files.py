"""File utilities built on the Hadoop FileSystem API, so they work on any store Spark can read."""

import re
from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import preferring

# Schema of Spark's binaryFile data source.
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, with ``.`` and ``..`` resolved."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but percent-encoded to match how Spark reports input files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a small file. Fails if the path already exists, unless ``overwrite`` is set."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = _without_checksums(fs).create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    string_utils = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils")
    return string_utils.join("\0", _java_array_to_list(spark, paths)).split("\0")


def filter_existing_paths(spark: SparkSession, paths: Collection[str]) -> list[str]:
    """Return the paths that exist, listing each parent directory once.

    The paths must already be qualified with :func:`qualify_path`.
    """
    parents = {path.rpartition("/")[0] for path in paths}
    children = (
        path for parent in parents for path in glob_paths(spark, f"{literal(parent)}/*")
    )
    return sorted(set(paths).intersection(children))


def reads_from_path(df: DataFrame, path: str) -> bool:
    """Return whether any input file is at or under the path. File names stay in the JVM."""
    spark = df.sparkSession
    sorted_files = getattr(spark._jvm, "java.util.TreeSet")(
        _java_array_to_list(spark, df._jdf.inputFiles())
    )
    uri = qualify_uri(spark, path).rstrip("/")
    # A URI without a host can be written with either one slash or three.
    uri_variants = {
        re.sub(r"^(\w+):(?:///|/(?!/))", rf"\1:{slashes}", uri)
        for slashes in ("/", "///")
    }
    return any(
        sorted_files.contains(variant)
        or (sorted_files.ceiling(f"{variant}/") or "").startswith(f"{variant}/")
        for variant in uri_variants
    )


def any_input_path_contains(df: DataFrame, substring: str) -> bool:
    """Return whether any input file path contains the substring. File names stay in the JVM."""
    pattern_class = getattr(df.sparkSession._jvm, "java.util.regex.Pattern")
    predicate = pattern_class.compile(substring, pattern_class.LITERAL).asPredicate()
    return _java_array_to_list(df.sparkSession, df._jdf.inputFiles()).removeIf(
        predicate
    )


def bulk_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark lists files with one task per core, not per directory."""
    cores = spark.sparkContext.defaultParallelism
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


def literal(path: str) -> str:
    """Escape glob characters so that the path matches only itself."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


def iter_data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each file Spark would read under ``path``, if it exists.

    Directories are listed lazily, so finding a single file in a large table is cheap.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)

    def walk(directory) -> Iterator[tuple[str, int]]:
        for status in fs.listStatus(directory):
            child = status.getPath()
            if child.getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from walk(child)
            else:
                yield child.toString(), status.getLen()

    if fs.exists(hadoop_path):
        yield from walk(hadoop_path)


def _java_array_to_list(spark: SparkSession, array):
    """Convert a Java array to a Java list using a constant number of Py4J calls."""
    jvm, size = spark._jvm, len(array)
    object_array = spark.sparkContext._gateway.new_array(jvm.Object, size)
    jvm.System.arraycopy(array, 0, object_array, 0, size)
    return getattr(jvm, "java.util.ArrayList")(
        getattr(jvm, "java.util.Arrays").asList(object_array)
    )


def _without_checksums(fs):
    """Bypass the local file system's sidecar checksum files, which a crash could leave stale."""
    is_checksummed = fs.getClass().getSimpleName() in (
        "LocalFileSystem",
        "ProxyLocalFileSystem",
    )
    return fs.getRawFileSystem() if is_checksummed else fs
