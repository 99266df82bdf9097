"""Shipping lead time prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.lines import select_typed_columns
from orderlake.operators.skew import join_lookup
from orderlake.reports.shipping import MAX_LEAD_DAYS, lead_days
from orderlake.sources.workspace import materialize

SHIPMENT_COLUMNS = ("order_id", "order_date", "ship_date", "ship_mode", "city")
MIN_EXAMPLES = 3


def predict_shipping_days(lines_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on pre-cutoff shipments with a known lead time and predict days to ship for the rest.

    The estimate starts at the overall median. Ship mode, city and expected ship weekday each add
    their median residual in turn. Medians minimise absolute error and are robust to outliers such
    as delayed parcels. Rare or unseen factor values have no effect.
    """
    shipments_df = materialize(
        select_typed_columns(lines_df, *SHIPMENT_COLUMNS)
        .dropna(subset="order_date")
        .distinct()
    )
    shipments_df = shipments_df.withColumns(
        {
            "actual_days": lead_days("order_date", "ship_date"),
            "weekday": F.weekday("order_date"),
        }
    )
    is_training = (F.col("order_date") < cutoff_date) & F.isnotnull("actual_days")
    # Training only needs lead time frequencies, so pre-aggregate before computing the medians.
    training_df = shipments_df.filter(is_training).groupBy(
        "ship_mode", "city", "weekday", "actual_days"
    )
    training_df = materialize(training_df.count())
    scoring_df = shipments_df.filter(~is_training)

    estimate = F.col("estimate")
    overall_median = F.lit(
        training_df.agg(_weighted_median(F.col("actual_days"))).first()[0] or 0.0
    )
    training_df, scoring_df = (
        df.withColumn("estimate", overall_median) for df in (training_df, scoring_df)
    )
    ship_weekday = F.pmod(F.col("weekday") + F.floor(estimate), F.lit(7))
    residual = F.col("actual_days") - estimate
    for factor in (F.lower(F.trim("ship_mode")), F.lower(F.trim("city")), ship_weekday):
        effects_df = materialize(
            training_df.groupBy(factor.alias("level"))
            .agg(_weighted_median(residual).alias("effect"), F.sum("count").alias("n"))
            .filter(F.col("n") >= MIN_EXAMPLES)
            .drop("n")
        )
        training_df, scoring_df = (
            _apply_factor_effect(df, factor, effects_df)
            for df in (training_df, scoring_df)
        )

    clamped_estimate = F.greatest(F.lit(0.0), F.least(estimate, F.lit(MAX_LEAD_DAYS)))
    return scoring_df.select(
        *SHIPMENT_COLUMNS, "actual_days", clamped_estimate.alias("predicted_days")
    )


def _weighted_median(value: Column) -> Column:
    return F.percentile(value, 0.5, F.col("count"))


def _apply_factor_effect(
    df: DataFrame, factor: Column, effects_df: DataFrame
) -> DataFrame:
    joined_df = join_lookup(
        df.withColumn("level", factor), effects_df, ["level"], "left"
    )
    adjusted_estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
    return joined_df.withColumn("estimate", adjusted_estimate).drop("level", "effect")
