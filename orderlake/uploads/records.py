"""Strict, positional and permissive readers for CSV uploads, plus column type inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.arguments import check_type
from orderlake.functions.csv_text import CSV_DIALECT
from orderlake.functions.numbers import TYPE_WIDENING_ORDER, narrowest_type
from orderlake.operators.columns import with_column_computed_once
from orderlake.schema import FIELDS, REQUIRED_FIELDS
from orderlake.uploads.headers import header_status
from orderlake.uploads.parsing import (
    field_index,
    field_value,
    line_rejection_reason,
    split_uploads,
    with_header,
)


def read_by_position(uploads: DataFrame, width: int = len(FIELDS)) -> DataFrame:
    """Read well-formed lines as ``width`` string columns (``_c0``, ...), assuming no header."""
    check_type("uploads", uploads, DataFrame)
    check_type("width", width, int)
    columns = [field_value(index).alias(f"_c{index}") for index in range(width)]
    lines = split_uploads(uploads.select("upload_id", "content"))
    return lines.dropna(subset="fields").select("upload_id", "line_no", *columns)


def read_by_name(uploads: DataFrame) -> DataFrame:
    """Read the required fields by name from the valid lines of uploads with a valid header."""
    valid_uploads = (
        with_header(uploads)
        .filter(header_status() == "ok")
        .withColumn("places", F.array(*map(field_index, REQUIRED_FIELDS)))
        .select(
            "upload_id",
            "file_name",
            "content",
            "places",
            F.size("raw_names").alias("width"),
        )
    )
    columns = [
        field_value(F.get("places", i)).alias(name)
        for i, name in enumerate(REQUIRED_FIELDS)
    ]
    valid_lines = split_uploads(valid_uploads).filter(
        "line_no > 1 AND array_size(fields) = width"
    )
    return valid_lines.select("upload_id", "line_no", *columns, "file_name")


def rejected_lines(uploads: DataFrame) -> DataFrame:
    """Return lines that would misalign or lose columns, with their location and the reason."""
    rejected = _find_malformed_lines(with_header(uploads), "file_name")
    return rejected.select("upload_id", "line_no", "reason", "raw_line", "file_name")


def salvage_lines(uploads: DataFrame) -> DataFrame:
    """Recover fields from rejected data lines using Spark's permissive CSV parser.

    Short lines are padded with nulls, extra fields are dropped and stray quotes stay in the value.
    Field names come from the file's header, or from the standard header if it cannot be parsed.
    ``reason`` is kept in the output because an unquoted comma shifts all subsequent values.
    """
    default_names = F.lit(list(FIELDS))
    header_df = with_header(uploads).withColumn(
        "clean_names", F.coalesce("clean_names", default_names)
    )
    indexed_df = header_df.withColumn("places", F.array(*map(field_index, FIELDS)))
    max_index = indexed_df.agg(F.max(F.array_max("places"))).first()[0] or 0

    malformed_df = _find_malformed_lines(indexed_df, "places").filter("line_no > 1")
    parsed_df = with_column_computed_once(
        malformed_df, "parsed", _parse_permissive(max(max_index, 0) + 1)
    )
    reordered_values = F.transform("places", lambda index: F.get("values", index))
    file_order_df = parsed_df.withColumn("values", F.expr("array(parsed.*)"))
    return file_order_df.withColumn("values", reordered_values).select(
        "upload_id",
        "line_no",
        "reason",
        *[F.get("values", index).alias(name) for index, name in enumerate(FIELDS)],
        F.size(F.array_compact("values")).alias("recovered_fields"),
        "raw_line",
    )


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per upload and column position."""
    header_df = with_header(uploads).dropna(subset="raw_names")
    # Keep the header line as a row of nulls so that columns without data still appear.
    cells = (
        split_uploads(header_df.select("upload_id", "raw_names", "content"))
        .filter(F.array_size("fields") == F.size("raw_names"))
        .select("*", F.posexplode("raw_names").alias("index", "column_name"))
        .withColumn("value", F.when(F.col("line_no") > 1, field_value(F.col("index"))))
    )
    value = F.col("value")
    widest_type_index = F.max(F.when(value.isNotNull(), narrowest_type(value)))
    return cells.groupBy(
        "upload_id", (F.col("index") + 1).alias("position"), "column_name"
    ).agg(
        F.count(value).alias("filled_values"),
        F.coalesce(
            F.get(F.lit(list(TYPE_WIDENING_ORDER)), widest_type_index), F.lit("string")
        ).alias("data_type"),
    )


def _find_malformed_lines(header_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    width = F.array_size("raw_names").alias("width")
    lines = split_uploads(
        header_df.select("upload_id", "content", width, *passthrough_columns)
    )
    return lines.withColumn("reason", line_rejection_reason(F.col("width"))).dropna(
        subset="reason"
    )


def _parse_permissive(width: int) -> Column:
    """Parse the first ``width`` fields into a struct; some POS systems backslash-escape quotes."""
    line = F.col("raw_line")
    schema = ", ".join(f"_c{index} string" for index in range(width))
    options = {**CSV_DIALECT, "mode": "PERMISSIVE"}
    parsed_with_backslash = F.from_csv(line, schema, {**options, "escape": "\\"})
    return F.when(
        line.contains('\\"') & F.isnull("fields"), parsed_with_backslash
    ).otherwise(F.from_csv(line, schema, options))
