"""Daily sales forecasting per category."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import in_date_range
from orderlake.lines import deduplicate_lines
from orderlake.models.linear import fit_linear_predictor
from orderlake.operators.calendar import fill_missing_days
from orderlake.periods import Span
from orderlake.sources.workspace import materialize

DAYS_PER_YEAR = 365.25
SEASON_HARMONICS = 3
LEVEL_DAYS = 28
# Cap daily sales at this multiple of the category mean so one-off spikes don't distort training.
SPIKE_FACTOR = 3


def forecast_sales(
    lines_df: DataFrame, training_span: Span, horizon_days: int
) -> DataFrame:
    """Return forecast and actual daily sales per category for the days after the training span.

    A single trend, weekday and seasonality curve is fitted to all categories by Poisson regression
    on their mean-normalised daily totals, then scaled to each category's last four weeks.
    """
    series_df = materialize(_build_daily_series(lines_df, training_span, horizon_days))
    relative_sales = F.col("relative")
    training_df = series_df.dropna(subset="relative")
    curve = F.lit(1.0)
    if not training_df.isEmpty():
        features = _build_calendar_features(training_span)
        curve = F.exp(
            fit_linear_predictor(training_df, relative_sales, features, "poisson")
        )

    age_days = F.datediff(F.lit(training_span.last), "order_date")

    def sum_recent(value: Column) -> Column:
        recent_value = F.when(age_days.between(0, LEVEL_DAYS - 1), value)
        return F.sum(recent_value).over(Window.partitionBy("category"))

    level = F.col("mean") * F.try_divide(
        sum_recent(relative_sales), sum_recent(F.col("curve"))
    )
    return (
        series_df.withColumn("curve", curve)
        .withColumn("forecast", F.coalesce(level * F.col("curve"), F.lit(0.0)))
        .filter(age_days < 0)
        .select("category", "order_date", "actual", "forecast")
    )


def _build_daily_series(
    lines_df: DataFrame, training_span: Span, horizon_days: int
) -> DataFrame:
    """Build gap-filled daily totals; ``mean`` and ``relative`` use only the training span."""
    full_span = Span(training_span.first, training_span.last + timedelta(horizon_days))
    is_training = F.col("order_date") <= training_span.last
    totals_df = materialize(
        deduplicate_lines(
            lines_df.dropna(subset="category"), "category", "order_date", "sales"
        )
        .filter(in_date_range("order_date", full_span))
        .groupBy("category", "order_date")
        .agg(
            F.sum("sales").alias("actual"),
            F.count_if(is_training).alias("learnt_lines"),
        )
    )
    # Each window partition is bounded to one row per day of the span.
    category_window = Window.partitionBy("category")
    training_sales = F.when(is_training, F.greatest("actual", F.lit(0.0)))
    relative_sales = F.try_divide(training_sales, F.col("mean"))
    return (
        fill_missing_days(totals_df, ["category"], "order_date", full_span)
        .withColumn("mean", F.avg(training_sales).over(category_window))
        .withColumn("seen", F.sum("learnt_lines").over(category_window))
        .filter("seen > 0")
        .withColumn(
            "relative",
            F.when(relative_sales > SPIKE_FACTOR, SPIKE_FACTOR).otherwise(
                relative_sales
            ),
        )
    )


def _build_calendar_features(training_span: Span) -> list[Column]:
    """Build weekday indicators, plus trend and annual Fourier terms given a year of history."""
    features = [(F.weekday("order_date") == day).cast("double") for day in range(1, 7)]
    if training_span.days >= DAYS_PER_YEAR:
        years = F.datediff("order_date", F.lit(training_span.last)) / DAYS_PER_YEAR
        angles = [years * (2 * math.pi * k) for k in range(1, SEASON_HARMONICS + 1)]
        features += [years, *map(F.sin, angles), *map(F.cos, angles)]
    return features
