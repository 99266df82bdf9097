"""Helpers for selecting, renaming and adding columns."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_timestamp
from orderlake.functions.names import quoted, to_snake_case


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, or raise ``ValueError`` listing all missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*map(quoted, columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising ``ValueError`` if a column is missing or the new names collide.

    Spark silently ignores missing columns, and only reports a duplicate name when it is referenced.
    """
    require_columns(df, list(mapping))
    new_names = [mapping.get(name, name) for name in df.columns]
    name_counts = Counter(new_names)
    collisions = [
        old for old, new in zip(df.columns, new_names) if name_counts[new] > 1
    ]
    if collisions:
        raise ValueError(f"columns would share a name: {', '.join(collisions)}")
    return df.toDF(*new_names)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake_case, the lake's naming convention."""
    return rename_columns(df, {name: to_snake_case(name) for name in df.columns})


def with_source_file(df: DataFrame) -> DataFrame:
    """Set ``file_path`` to each row's source file. Apply to a file scan, before any shuffle."""
    return df.withColumn("file_path", F.col("_metadata.file_path"))


def with_run_time(df: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Set ``execution_datetime`` to the time of the run, in UTC."""
    timestamp = utc_timestamp(run_time) if isinstance(run_time, datetime) else run_time
    return df.withColumn("execution_datetime", timestamp)


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    Generator output can't be inlined, so exploding a single-element array acts as a barrier.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
