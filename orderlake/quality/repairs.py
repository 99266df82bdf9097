"""Repair order dates and amounts that strict type casting turns into null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_date_candidates
from orderlake.functions.numbers import parse_amount_candidates
from orderlake.lines import deduplicate_lines, typed


def repair_order_dates(lines: DataFrame) -> DataFrame:
    """Return lines whose order date fails strict parsing, with the first valid lenient parse."""
    return _repair_field(
        lines, "order_date", parse_date_candidates(F.col("order_date")), "repaired_date"
    )


def repair_amounts(lines: DataFrame) -> DataFrame:
    """Return lines whose amount fails strict parsing, with the first valid lenient parse."""
    return _repair_field(
        lines, "sales", parse_amount_candidates(F.col("sales")), "repaired_amount"
    )


def _repair_field(
    lines: DataFrame, field: str, candidates: Mapping[str, Column], output_col: str
) -> DataFrame:
    unparsed_df = lines.filter(F.isnotnull(field) & typed(field).isNull())
    matched_formats = [
        F.when(value.isNotNull(), format_name)
        for format_name, value in candidates.items()
    ]
    return deduplicate_lines(
        unparsed_df, "row_id", "file_id", F.col(field)
    ).withColumns(
        {
            "reading": F.coalesce(*matched_formats, F.lit("none")),
            output_col: F.coalesce(*candidates.values()),
        }
    )
