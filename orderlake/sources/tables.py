"""Table abstractions over the Parquet directories that jobs read and maintain.

Only one job may use a table at a time. Files are only ever deleted by Spark's own overwrite.
"""

import json
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from orderlake.functions.names import quoted
from orderlake.operators.columns import require_columns
from orderlake.session import preferring
from orderlake.sources import files, folders, writers
from orderlake.sources.folders import LONG_VALUES_FIELD, Partition
from orderlake.sources.gathering import can_gather, gathered, gather_scan
from orderlake.sources.sizing import task_sizing

FILE_NUMBER_COLUMN = "_file_number"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def truncate_folder(spark: SparkSession, path: str) -> None:
    """Empty a directory by overwriting it, leaving no data files or ``_SUCCESS`` marker."""
    empty_df = spark.range(0).withColumn("folder", F.col("id")).limit(0)
    writer = writers.parquet_writer(empty_df, path, ["folder"]).mode("overwrite")
    writer.options(
        partitionOverwriteMode="static", **{writers.MARK_SUCCESS_KEY: False}
    ).save()


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with Hive-style partitioning.

    Partition values are read back as strings, exactly as written and regardless of length.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has a data file, ignoring leftovers from aborted writes."""
        return self._first_file() is not None

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current contents; later writes are not picked up.

        The result has the merged schema of all files, or only ``columns``, which must all exist.
        """
        if (sample_file := self._first_file()) is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._read([self.path], sample_file, columns)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the schema's columns, or return an empty DataFrame if the table doesn't exist.

        Raises if the table is unreadable or is missing a column, since treating it as empty would
        make an incremental job reload everything.
        """
        return (
            self.read(schema.names)
            if self.exists()
            else empty_dataframe(self.spark, schema)
        )

    def read_as(self, schema: StructType) -> DataFrame:
        """Read with the given schema, using null for missing columns; empty if there is no table."""
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        return require_columns(self._scan([self.path], schema), schema.names)

    def read_partitions(
        self,
        partitions: Iterable[Partition],
        schema: StructType,
        all_columns: bool = False,
    ) -> DataFrame:
        """Read the given partitions or partition prefixes, like :meth:`read_or_empty`.

        No other partition is listed or opened. With ``all_columns``, any data found is returned
        with the merged schema of those partitions' files instead of ``schema``.
        """
        self._finish_swap()
        root = files.qualify_path(self.spark, self.path)
        columns = self.partition_by
        requested_paths = {
            f"{root}/{folders.format_partition_path(columns, partition)}".rstrip("/")
            for partition in partitions
        }
        paths = files.filter_existing_paths(self.spark, requested_paths)
        data_files = (
            file
            for path in paths
            for file, _ in files.iter_data_files(self.spark, path)
        )
        if (sample_file := next(data_files, None)) is None:
            return empty_dataframe(self.spark, schema)
        return self._read(paths, sample_file, None if all_columns else schema.names)

    def read_beside(self, batch_df: DataFrame, all_columns: bool = False) -> DataFrame:
        """Read only the partitions that a batch touches; see :meth:`read_partitions`."""
        if not self.exists():
            return empty_dataframe(self.spark, batch_df.schema)
        return self.read_partitions(
            self.partitions_of(batch_df), batch_df.schema, all_columns
        )

    def column_types(self) -> dict[str, DataType]:
        """Return the column types of one sample data file, or an empty dict if there is none."""
        sample_file = self._first_file()
        return (
            {f.name: f.dataType for f in self._stored_schema([sample_file])}
            if sample_file
            else {}
        )

    def partitions(self) -> list[Partition]:
        """List the table's partitions from directory names alone."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        self._finish_swap()
        pattern = "/".join(
            [files.literal(self.path), *(f"{c}=*" for c in self.partition_by)]
        )
        partition_paths = files.glob_paths(self.spark, pattern)
        return [
            folders.parse_partition_path(path, len(self.partition_by))
            for path in partition_paths
        ]

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the partitions the rows belong to, collecting only the distinct partition values."""
        partitions_df = self.to_stored(
            require_columns(rows, self.partition_by).distinct()
        )
        return [
            tuple(row) for row in partitions_df.drop(LONG_VALUES_FIELD.name).collect()
        ]

    def to_stored(self, rows: DataFrame) -> DataFrame:
        """Encode partition values for storage, so that external writers match this class."""
        require_columns(rows, self.partition_by)
        return folders.encode_partition_values(rows, self.partition_by)

    def append(
        self,
        rows: DataFrame,
        observation: Observation | None = None,
        cluster: bool = True,
    ) -> None:
        """Append rows as new files. Empty input adds no data file to a partitioned table.

        Disable ``cluster`` if each task already holds rows for only a few partitions.
        """
        self._finish_swap()
        self._save(self.to_stored(rows), "append", observation, cluster)

    def overwrite(
        self,
        rows: DataFrame,
        observation: Observation | None = None,
        cluster: bool = True,
    ) -> None:
        """Overwrite the table with rows not read from it. Not atomic: a failure may leave no table."""
        self._finish_swap()
        self._overwrite(self.to_stored(rows), observation, cluster)

    def append_scan(
        self, scan_df: DataFrame, observation: Observation | None = None
    ) -> None:
        """Like :meth:`append`, for a file scan, which can be clustered without materializing."""
        if can_gather(scan_df, self.partition_by):
            self.append(
                gather_scan(scan_df, self.partition_by), observation, cluster=False
            )
        else:
            self.append(scan_df, observation)

    def overwrite_scan(self, scan_df: DataFrame) -> None:
        """Like :meth:`overwrite`, for a file scan, which can be clustered without materializing."""
        if can_gather(scan_df, self.partition_by):
            self.overwrite(gather_scan(scan_df, self.partition_by), cluster=False)
        else:
            self.overwrite(scan_df)

    def replace(self, rows: DataFrame, observation: Observation | None = None) -> None:
        """Atomically replace the whole table, using the same swap as :meth:`replace_partitions`."""
        if observation is not None:
            rows = rows.observe(observation, F.count("*").alias("rows"))
        self._swap(self.to_stored(rows), whole=True, emptied=[])

    def replace_partitions(
        self, rows: DataFrame, emptied: Iterable[Partition] = ()
    ) -> None:
        """Replace the partitions present in ``rows``, clear those in ``emptied``, and keep the rest.

        The rows may be read from this table. They are staged and the swap is logged before it
        starts, so a failure leaves either the old table or a pending swap that the next access
        completes. If the rows have a :data:`FILE_NUMBER_COLUMN`, each partition gets one file per
        distinct value.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        self._swap(self.to_stored(rows), whole=False, emptied=list(emptied))

    def overwrite_partition(self, partition: Partition, rows: DataFrame) -> None:
        """Overwrite one partition or partition prefix with rows that omit its partition columns."""
        self._finish_swap()
        dynamic_columns = self.partition_by[len(partition) :]
        static_values = dict(zip(self.partition_by, map(F.lit, partition)))
        encoded_df = self.to_stored(rows.withColumns(static_values)).drop(
            *static_values
        )
        writers.save(encoded_df, self._folder(partition), "overwrite", dynamic_columns)

    def clear_partition(self, partition: Partition, schema: StructType) -> None:
        """Overwrite a partition with a single empty file that preserves the schema."""
        empty_df = empty_dataframe(self.spark, schema).drop(*self.partition_by)
        writers.save(empty_df, self._folder(partition), "overwrite", ())

    def swap_in(
        self, staged_df: DataFrame, whole: bool, emptied: Sequence[Partition]
    ) -> None:
        """Apply a logged swap. Idempotent, so it is safe to retry after a partial failure."""
        if whole:
            self._overwrite(staged_df)
            return
        if FILE_NUMBER_COLUMN in staged_df.columns:
            rows = staged_df.repartition(*self.partition_by, FILE_NUMBER_COLUMN).drop(
                FILE_NUMBER_COLUMN
            )
        else:
            rows = gather_scan(staged_df, self.partition_by)
        writer = writers.parquet_writer(rows, self.path, self.partition_by)
        with task_sizing(staged_df), preferring(
            self.spark, writers.MANY_PARTITIONS_SETTINGS
        ):
            writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save()
        # Dynamic overwrite skips partitions with no rows, so clear each of those with a small write.
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(
                pool.map(
                    lambda partition: self.clear_partition(partition, rows.schema),
                    emptied,
                )
            )

    def _overwrite(
        self,
        encoded_df: DataFrame,
        observation: Observation | None = None,
        cluster: bool = True,
    ) -> None:
        writers.check_not_overwriting_source(encoded_df, self.path)
        self._save(encoded_df, "overwrite", observation, cluster)
        if not any(files.iter_data_files(self.spark, self.path)):
            self.clear_partition([None] * len(self.partition_by), encoded_df.schema)

    def _save(
        self, rows: DataFrame, mode: str, observation: Observation | None, cluster: bool
    ) -> None:
        with gathered(rows, self.partition_by if cluster else ()) as clustered_df:
            writers.save(
                clustered_df,
                self.path,
                mode,
                self.partition_by,
                observation,
                cluster=False,
            )

    def _swap(self, encoded_df: DataFrame, **swap_args) -> None:
        self._finish_swap()
        writers.save(encoded_df, self._aside("rows"), "overwrite", ())
        log_entry = (
            json.dumps({"schema": encoded_df.schema.jsonValue(), **swap_args}) + "\n"
        )
        files.write_bytes(
            self.spark, self._aside("due"), log_entry.encode(), overwrite=True
        )
        self._finish_swap()

    def _finish_swap(self) -> None:
        log_entry = files.read_text(self.spark, self._aside("due"))
        # A truncated log entry means the swap never started.
        if not log_entry.endswith("\n"):
            return
        swap_args = json.loads(log_entry)
        reader = self.spark.read.schema(StructType.fromJson(swap_args.pop("schema")))
        self.swap_in(reader.parquet(files.literal(self._aside("rows"))), **swap_args)
        files.write_bytes(self.spark, self._aside("due"), b"", overwrite=True)
        truncate_folder(self.spark, self._aside("rows"))

    def _aside(self, name: str) -> str:
        parent, separator, table_name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}_{table_name}_swap/{name}"

    def _folder(self, partition: Partition) -> str:
        return (
            f"{self.path}/{folders.format_partition_path(self.partition_by, partition)}"
        )

    def _first_file(self) -> str | None:
        self._finish_swap()
        return next(
            (path for path, _ in files.iter_data_files(self.spark, self.path)), None
        )

    def _folder_columns(self) -> Sequence[str]:
        """Return the declared partition columns, or infer them from the directory layout."""
        if self.partition_by:
            return self.partition_by
        relative_path = self._first_file().removeprefix(
            files.qualify_path(self.spark, self.path)
        )
        return [
            segment.split("=")[0]
            for segment in relative_path.split("/")[:-1]
            if "=" in segment
        ]

    def _read(
        self, paths: Sequence[str], sample_file: str, columns: Sequence[str] | None
    ) -> DataFrame:
        """Scan the paths, reading every footer unless the sample file has all requested columns."""
        if columns is None:
            return self._scan(paths, self._stored_schema(paths))
        schema = self._stored_schema([sample_file])
        if not set(columns) <= {*schema.names, *self._folder_columns()}:
            schema = self._stored_schema(paths)
        return require_columns(self._scan(paths, schema), columns)

    def _stored_schema(self, paths: Sequence[str]) -> StructType:
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        with files.bulk_listing(self.spark):
            return reader.parquet(*map(files.literal, paths)).schema

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Scan with string partition columns, since type inference would turn month 03 into 3."""
        partition_columns = self._folder_columns()
        fields = [
            field
            for field in schema
            if field.name not in (*partition_columns, LONG_VALUES_FIELD.name)
        ]
        fields += [
            LONG_VALUES_FIELD,
            *(StructField(column, StringType()) for column in partition_columns),
        ]
        reader = self.spark.read.schema(StructType(fields)).option(
            "basePath", self.path
        )
        with files.bulk_listing(self.spark):
            encoded_df = reader.parquet(*map(files.literal, paths))
        # Decoding prevents partition pruning, so do it only when a path contains a hashed value.
        if files.any_input_path_contains(encoded_df, f"={folders.HASHED_VALUE_PREFIX}"):
            return folders.decode_partition_values(encoded_df, partition_columns)
        return encoded_df.select(
            *[quoted(field.name) for field in fields if field != LONG_VALUES_FIELD]
        )


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table that writes each full snapshot to its own numbered directory.

    A version becomes visible once Spark writes its ``_SUCCESS`` marker, so readers never see a
    partial write, and the previous version stays current if a write fails.
    """

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = files.glob_paths(
            self.spark, f"{files.literal(self.path)}/v[0-9]*/_SUCCESS"
        )
        return sorted(
            int(marker.split("/")[-2].removeprefix("v")) for marker in markers
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        if version is None:
            version = max(self.versions(), default=None)
        if version is None:
            raise FileNotFoundError(f"no complete version at {self.path}")
        return self.spark.read.parquet(files.literal(self._folder(version)))

    def publish(self, rows: DataFrame, version: int | None = None) -> None:
        """Write rows as the given version, defaulting to the next one."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        version_path = self._folder(version)
        writers.check_not_overwriting_source(rows, version_path)
        writer = writers.parquet_writer(rows, version_path, ()).mode("overwrite")
        writer.option(writers.MARK_SUCCESS_KEY, True).save()

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version}"
