"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlake.functions.dates import explode_date_range, in_date_range
from orderlake.functions.numbers import sum_or_zero
from orderlake.periods import Span


def fill_missing_days(
    totals_df: DataFrame, keys: Sequence[str], date_column: str, span: Span
) -> DataFrame:
    """Return one row per key and day of the span, filling missing measures with 0.

    Rows with a null or out-of-range date don't contribute to the measures, but their key still
    gets a series. ``totals_df`` is scanned twice when ``keys`` is non-empty.
    """
    keys_df = (
        totals_df.select(*keys).distinct()
        if keys
        else totals_df.sparkSession.range(0, 1, 1, 1)
    )
    date_spine_df = keys_df.select(*keys, explode_date_range(span).alias(date_column))
    measure_cols = [
        name for name in totals_df.columns if name not in (*keys, date_column)
    ]
    return (
        totals_df.filter(in_date_range(date_column, span))
        .unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy(*keys, date_column)
        .agg(*[sum_or_zero(name).alias(name) for name in measure_cols])
    )
