"""Row counts over lookback windows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECENCY_DAYS = (5, 15, 30)
TOTAL_COUNT_COLUMN = "total_quantity_of_orders"


def count_column_name(days: int) -> str:
    """Return the name of the count column for a lookback window of ``days`` days."""
    return f"quantity_of_orders_last_{days}_days"


def is_recent(date_column: Column | str, as_of: date | Column, days: int) -> Column:
    """Check whether the date is at most ``days`` days before ``as_of``; later dates also match."""
    return F.datediff(F.lit(as_of), date_column) <= days


def recency_counts(
    df: DataFrame,
    keys: Sequence[str],
    as_of: date,
    days: Sequence[int] = RECENCY_DAYS,
    date_column: str = "order_date",
    weight: str | None = None,
) -> DataFrame:
    """Count rows per key, within each lookback window and in total.

    Rows with a null date count only towards the total. For pre-aggregated input, ``weight`` names
    the column holding each row's count.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    weights_by_days = {
        n: F.when(is_recent(date_column, as_of, n), row_weight).otherwise(0)
        for n in days
    }
    recent_counts = [
        F.sum(col).alias(count_column_name(n)) for n, col in weights_by_days.items()
    ]
    return df.groupBy(*keys).agg(
        *recent_counts, F.sum(row_weight).alias(TOTAL_COUNT_COLUMN)
    )
