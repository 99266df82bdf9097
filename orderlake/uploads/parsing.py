"""Parse CSV uploads into headers, lines and fields.

An upload has an ``upload_id`` and its text in ``content``. Each line is one record, so an unclosed
quote never affects the next line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.csv_text import first_line, split_fields, split_lines, unquote
from orderlake.functions.names import snake_case_text
from orderlake.functions.text import null_if_empty
from orderlake.operators.columns import with_column_computed_once
from orderlake.operators.skew import repartition_for_fanout

LARGE_UPLOAD_BYTES = 4 << 20
LINES_PER_BLOCK = 2_000


def with_header(uploads: DataFrame) -> DataFrame:
    """Add the first line as ``header_line``, and its fields as ``raw_names`` and ``clean_names``.

    All three are null if the line is missing or empty. The names are also null if it is malformed.
    """

    def parse_names(line_column: str) -> Column:
        return F.transform(split_fields(F.col(line_column)), unquote)

    header_columns = {
        "header_line": null_if_empty(first_line(F.col("content"))),
        "raw_names": parse_names("header_line"),
        "_clean_line": snake_case_text(F.col("header_line")),
        "clean_names": parse_names("_clean_line"),
    }
    for name, expr in header_columns.items():
        uploads = with_column_computed_once(uploads, name, expr)
    return uploads.drop("_clean_line")


def split_uploads(
    uploads: DataFrame,
    large_bytes: int = LARGE_UPLOAD_BYTES,
    block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Return one row per non-empty line, with ``line_no``, ``raw_line`` and ``fields``.

    ``fields`` retains its quotes and is null for a malformed line. Columns other than ``content``
    are passed through. Small uploads are parsed without a shuffle; large ones are split into
    blocks of lines and repartitioned.
    """
    passthrough_columns = uploads.drop("content").columns
    is_large = F.octet_length("content") > large_bytes
    lines = split_lines(F.col("content")).alias("lines")
    small_uploads = uploads.filter(~is_large).select(
        *passthrough_columns, F.lit(0).alias("block"), lines
    )

    block_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(block))
    line_slices = F.transform(
        block_starts, lambda start: F.slice("lines", start, block)
    )
    blocks = uploads.filter(is_large).select(*passthrough_columns, lines)
    blocks = blocks.select(
        *passthrough_columns, F.posexplode(line_slices).alias("block", "lines")
    )

    numbered_lines = (
        small_uploads.unionByName(
            repartition_for_fanout(blocks, ["upload_id", "block"])
        )
        .select(
            *passthrough_columns,
            "block",
            F.posexplode_outer("lines").alias("place", "raw_line"),
        )
        .filter("raw_line != ''")
        .select(
            *passthrough_columns,
            (F.col("block") * block + F.col("place") + 1).alias("line_no"),
            "raw_line",
        )
    )
    return with_column_computed_once(
        numbered_lines, "fields", split_fields(F.col("raw_line"))
    )


def field_value(index: Column | int) -> Column:
    """Return the unquoted field at a zero-based index, or null if it is empty or missing."""
    return null_if_empty(unquote(F.get("fields", index)))


def field_index(name: str) -> Column:
    """Return the zero-based index of the first column with this normalised name, or -1."""
    return (F.array_position("clean_names", name) - 1).cast("int")


def line_rejection_reason(width: Column) -> Column:
    """Return why a line is invalid for a header of ``width`` columns, or null if it is valid.

    A null ``width`` means the header could not be parsed.
    """
    field_count = F.array_size("fields")
    return (
        F.when(width.isNull(), "bad_header")
        .when(field_count.isNull(), "bad_quotes")
        .when(field_count < width, "too_few_fields")
        .when(field_count > width, "too_many_fields")
    )
