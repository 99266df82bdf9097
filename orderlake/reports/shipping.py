"""Shipping lead times and order backlog, computed from the golden sales history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import sum_or_zero
from orderlake.operators.calendar import fill_missing_days
from orderlake.periods import Span
from orderlake.schema import ORDER_VALUE_COLUMNS

MAX_LEAD_DAYS = 60


def lead_days(order_date_col: str, ship_date_col: str) -> Column:
    """Return the days from order to shipment, or null if unknown or outside the valid range."""
    days = F.datediff(ship_date_col, order_date_col)
    return F.when(days.between(0, MAX_LEAD_DAYS), days)


def lead_times(history: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile lead time per shipment mode and city.

    Percentiles are exact, derived from each group's histogram of the 61 possible lead times.
    """
    keys = ("shipment_mode", "city")
    lead_time, count = F.col("lead"), F.col("count")
    valid_count = F.when(lead_time.isNotNull(), count)
    cumulative_window = Window.partitionBy(*keys).orderBy(lead_time)
    histogram = (
        history.select("order_id", *ORDER_VALUE_COLUMNS)
        .distinct()
        .groupBy(*keys, lead_days("order_date", "shipment_date").alias("lead"))
        .count()
        .withColumn("reached", F.sum(valid_count).over(cumulative_window))
        .withColumn("usable", F.sum(valid_count).over(Window.partitionBy(*keys)))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("usable") * percent, lead_time)
        )

    return histogram.groupBy(*keys).agg(
        F.sum(count).alias("shipments"),
        sum_or_zero(F.when(lead_time.isNull(), count)).alias("unusable"),
        (F.sum(lead_time * count) / F.sum(valid_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def daily_backlog(history: DataFrame, span: Span) -> DataFrame:
    """Count the orders opened, closed and still open per day, using each order's latest version.

    Each order produces an open and a close event instead of one row per open day, and the backlog
    is the running balance of those events.
    """

    def max_in_latest_run(value: Column) -> Column:
        return F.max(F.struct("execution_datetime", value.alias("value")))["value"]

    # Use epoch days so that negation turns the earliest date into a max, and unshipped orders
    # can take a far-future sentinel.
    unshipped_sentinel = F.lit(2**31 - 1)
    orders = (
        history.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            (-max_in_latest_run(-F.unix_date("order_date"))).alias("opens"),
            max_in_latest_run(
                F.coalesce(F.unix_date("shipment_date"), unshipped_sentinel)
            ).alias("ships"),
        )
        .dropna(subset="opens")
    )
    # Clamp earlier events to the day before the span to form the opening balance.
    extended_span = span.extended_back(1)
    events = F.posexplode(F.array("opens", F.greatest("opens", "ships"))).alias(
        "closes", "day"
    )
    event_date = F.greatest(F.date_from_unix_date("day"), F.lit(extended_span.first))
    daily_df = (
        orders.select(events)
        .filter(F.col("day") < unshipped_sentinel)
        .groupBy(event_date.alias("calendar_date"))
        .agg(
            F.sum(1 - F.col("closes")).alias("opened"), F.sum("closes").alias("closed")
        )
    )
    # The unpartitioned window is safe because it receives only one row per day of the span.
    balance = F.sum(F.col("opened") - F.col("closed")).over(
        Window.orderBy("calendar_date")
    )
    backlog_df = fill_missing_days(
        daily_df, [], "calendar_date", extended_span
    ).withColumn("backlog", balance)
    return backlog_df.filter(F.col("calendar_date") >= span.first)
