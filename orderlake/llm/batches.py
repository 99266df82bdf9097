"""Run Python functions over size-bounded Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import orderlake
from orderlake.sources import files
from orderlake.sources.workspace import new_temp_path

MAX_BATCH_BYTES = 6 << 20

Columns = Sequence[Iterable]

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it yields the columns of each output batch.

    An input batch exceeds :data:`MAX_BATCH_BYTES` only if it consists of a single row.
    """
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch; it returns the columns of one output batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing one argument per column.

    An array of structs is passed as a list of tuples, which is empty if the array is null.
    """
    num_columns = len(StructType.fromDDL(schema))

    def process_batch(batch: pa.RecordBatch) -> Columns:
        input_rows = zip(*map(_to_python_list, batch.columns))
        output_rows = [row for values in input_rows for row in func(*values)]
        return [[row[index] for row in output_rows] for index in range(num_columns)]

    return map_batches(df, process_batch, schema)


def map_cogrouped_rows(
    spark: SparkSession,
    cogrouped: PandasCogroupedOps,
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the left rows of each cogroup, like :func:`map_rows`.

    The right side is passed as the last argument, as an Arrow table. Groups in which either side
    is empty produce no rows.
    """
    _ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = (_to_python_list(column.combine_chunks()) for column in left.columns)
        input_rows = zip(*columns) if left.num_rows and right.num_rows else ()
        output_rows = [row for values in input_rows for row in func(*values, right)]
        columns = [
            [row[index] for row in output_rows] for index in range(len(arrow_schema))
        ]
        return pa.table(columns, schema=arrow_schema)

    return cogrouped.applyInArrow(process_cogroup, spark_schema)


def filter_batches(
    df: DataFrame,
    columns: Sequence[Column],
    predicate: Callable[[pa.RecordBatch], Iterable[bool]],
) -> DataFrame:
    """Filter rows with a vectorised ``predicate``, which receives batches of only ``columns``."""
    _ship_package(df.sparkSession)

    @F.arrow_udf("boolean")
    def predicate_udf(struct_array: pa.Array) -> pa.Array:
        batches = _split_batch(pa.RecordBatch.from_struct_array(struct_array))
        return pa.array(
            [keep for batch in batches for keep in predicate(batch)], pa.bool_()
        )

    return df.filter(predicate_udf(F.struct(*columns)))


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list.

    Arrays of structs are converted field by field, which is many times faster than Arrow's
    value-by-value conversion of nested types.
    """
    if not (
        pa.types.is_list(column.type) and pa.types.is_struct(column.type.value_type)
    ):
        return column.to_pylist()
    fields = [
        (
            field.to_pylist()
            if field.null_count
            else field.to_numpy(zero_copy_only=False).tolist()
        )
        for field in column.flatten().flatten()
    ]
    structs = zip(*fields)
    return [
        list(islice(structs, size or 0)) for size in column.value_lengths().to_pylist()
    ]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > MAX_BATCH_BYTES:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    package_dir = Path(orderlake.__file__).parent
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{new_temp_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_uri(spark, zip_path))
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
