"""Header validation for CSV uploads. None of these checks requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schema import FIELDS, PROVENANCE_COLUMNS, REQUIRED_FIELDS
from orderlake.uploads.parsing import with_header


def header_status() -> Column:
    """Return the first validation error for an upload's header, or ``ok``."""
    names = F.col("clean_names")
    return (
        F.when(F.isnull("header_line"), "empty")
        .when(names.isNull(), "malformed")
        .when(F.size(F.array_distinct(names)) < F.size(names), "collision")
        .when(F.size(_missing_names()) > 0, "missing_columns")
        .otherwise("ok")
    )


def validate_headers(uploads: DataFrame) -> DataFrame:
    """Return each upload's header status, missing required columns and unexpected columns."""
    extra_names = F.array_except("clean_names", F.lit(list(FIELDS)))
    return with_header(uploads).select(
        "upload_id",
        header_status().alias("status"),
        F.array_join(F.sort_array(_missing_names()), ",").alias("missing_columns"),
        F.array_join(F.sort_array(extra_names), ",").alias("extra_columns"),
    )


def map_column_names(uploads: DataFrame) -> DataFrame:
    """Map each raw column name to its normalised name, flagging collisions and reserved names."""
    names = F.col("clean_names")
    name = F.col("clean_name")
    first_position = F.array_position(names, name)
    last_position = F.size(names) + 1 - F.array_position(F.reverse(names), name)
    return (
        with_header(uploads)
        .select("*", F.posexplode(names).alias("index", "clean_name"))
        .select(
            "upload_id",
            (F.col("index") + 1).alias("position"),
            F.get("raw_names", "index").alias("raw_name"),
            name,
            (first_position != last_position).alias("collides"),
            name.isin(*PROVENANCE_COLUMNS).alias("reserved"),
        )
    )


def _missing_names() -> Column:
    return F.array_except(F.lit(list(REQUIRED_FIELDS)), "clean_names")
