"""Readers for CSV and Parquet files."""

from collections.abc import Mapping
from types import NoneType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.arguments import check_choice, check_type
from orderlake.functions.csv_text import CSV_DIALECT, unquote
from orderlake.functions.numbers import TYPE_WIDENING_ORDER, narrowest_type
from orderlake.functions.text import null_if_empty
from orderlake.operators.columns import with_column_computed_once
from orderlake.sources.csv_records import csv_records
from orderlake.sources.workspace import materialize

FILE_FORMATS = ("csv", "parquet")
CSV_OPTIONS = ("header", "infer_schema")


def read_files(
    spark: SparkSession,
    file_format: str,
    path: str,
    options: Mapping[str, bool] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the CSV or Parquet files under a path.

    CSV is read as string columns with positional names unless ``options`` sets both ``header`` and
    ``infer_schema``. ``header`` takes column names from the first line, and ``infer_schema`` gives
    each column the narrowest of int, bigint, double and string that fits all its values. An explicit
    ``schema`` sets names and types for either format, and lets ``header`` be used on its own.

    Quoted fields may contain line breaks, and empty fields are null. Malformed lines are parsed on a
    best-effort basis without affecting other lines. CSV is read eagerly into an intermediate table.

    Raises:
        TypeError: if an argument has the wrong type.
        ValueError: if the format or an option is unknown, or the files' headers differ.
    """
    check_type("spark", spark, SparkSession)
    check_type("path", path, str)
    check_type("options", options, Mapping, NoneType)
    check_type("schema", schema, StructType, NoneType)
    check_choice("file_format", file_format, FILE_FORMATS)
    options = dict(options or {})
    for name, value in options.items():
        check_choice("options", name, CSV_OPTIONS)
        check_type(f"options[{name!r}]", value, bool)

    if file_format == "parquet":
        return spark.read.load(path, "parquet", schema)
    if schema is not None:
        raw_df, _ = _read_csv_as_text(
            spark, path, options.get("header", False), len(schema)
        )
        return _cast_columns(raw_df, [field.dataType for field in schema]).toDF(
            *schema.names
        )
    if set(options) != set(CSV_OPTIONS):
        options = dict.fromkeys(CSV_OPTIONS, False)
    raw_df, column_names = _read_csv_as_text(spark, path, options["header"])
    return (
        _cast_columns(raw_df, _infer_types(raw_df))
        if options["infer_schema"]
        else raw_df
    ).toDF(*column_names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory of archived tables."""
    check_type("data_dir", data_dir, str)
    return read_files(spark, "parquet", f"{data_dir}/{name}.parquet")


def _read_csv_as_text(
    spark: SparkSession, path: str, header: bool, width: int | None = None
) -> tuple[DataFrame, list[str]]:
    """Return the CSV fields as positional string columns, along with the final column names."""
    with csv_records(spark, [path]) as parsed:
        width = (
            width
            or _max_array_size(parsed.headers, "names")
            or _max_array_size(parsed.records, "fields")
            or 1
        )
        column_names = positional_names = [f"_c{index}" for index in range(width)]
        records_df = parsed.records
        if header:
            distinct_headers = (
                parsed.headers.select("names").distinct().limit(2).collect()
            )
            if len(distinct_headers) > 1:
                raise ValueError(f"the files under {path} have different headers")
            column_names = (
                distinct_headers and distinct_headers[0].names or positional_names
            )
            records_df = records_df.filter("line_no > 1")

        schema_ddl = ", ".join(f"{name} string" for name in positional_names)
        fallback_fields = F.when(
            F.isnull("fields"), F.from_csv("text", schema_ddl, CSV_DIALECT)
        )
        values = (
            F.coalesce(unquote(F.get("fields", index)), F.col("salvaged")[name])
            for index, name in enumerate(positional_names)
        )
        raw_df = with_column_computed_once(
            records_df, "salvaged", fallback_fields
        ).select(*map(null_if_empty, values))
        return materialize(raw_df.toDF(*positional_names)), column_names


def _max_array_size(df: DataFrame, array_column: str) -> int | None:
    return df.agg(F.max(F.array_size(array_column))).first()[0]


def _infer_types(raw_df: DataFrame) -> list[str]:
    values_df = raw_df.select(F.posexplode(F.array(*raw_df.columns))).dropna()
    widest_types = dict(
        values_df.groupBy("pos").agg(F.max(narrowest_type(F.col("col")))).collect()
    )
    return [
        TYPE_WIDENING_ORDER[widest_types.get(index, -1)]
        for index in range(len(raw_df.columns))
    ]


def _cast_columns(raw_df: DataFrame, data_types: list) -> DataFrame:
    return raw_df.select(
        *[
            F.col(name).try_cast(data_type)
            for name, data_type in zip(raw_df.columns, data_types)
        ]
    )
