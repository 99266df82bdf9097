"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.lines import select_typed_columns
from orderlake.models.linear import fit_linear_predictor
from orderlake.sources.workspace import materialize

LOOK_BACK_DAYS = (30, 90, 180)


def predict_repeat_purchases(
    lines_df: DataFrame, cutoff_date: date, horizon_days: int, training_periods: int = 3
) -> DataFrame:
    """Return each existing customer's probability of ordering within the horizon, and the outcome.

    A logistic regression is trained on earlier snapshots whose horizons all end before the
    cutoff, so no data from the cutoff onwards leaks into the predictions.
    ``training_periods`` is the number of training snapshots, and therefore the maximum number of
    labelled rows per customer.
    """
    snapshot_dates = [
        cutoff_date - timedelta(horizon_days * lag)
        for lag in range(training_periods + 1)
    ]
    snapshots_df = materialize(_build_snapshots(lines_df, snapshot_dates, horizon_days))
    training_df = snapshots_df.filter(F.col("asked_on") < cutoff_date)

    label = F.col("ordered_again")
    num_examples, num_positives = training_df.agg(
        F.count("*"), F.count_if(label)
    ).first()
    if 0 < num_positives < num_examples:
        log_odds = fit_linear_predictor(
            training_df, label, _build_features(), "binomial"
        )
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    scoring_df = snapshots_df.filter(F.col("asked_on") == cutoff_date)
    return scoring_df.select("customer_id", label, probability.alias("probability"))


def _build_snapshots(
    lines_df: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build order history features and a label per snapshot date and customer with prior orders."""
    order_days_df = (
        select_typed_columns(lines_df, "customer_id", "order_date").dropna().distinct()
    )
    age_days = F.datediff("asked_on", "order_date")
    prior_order_age = F.when(age_days > 0, age_days)
    return (
        order_days_df.withColumn("asked_on", F.explode(F.lit(snapshot_dates)))
        .groupBy("customer_id", "asked_on")
        .agg(
            F.min(prior_order_age).alias("recency"),
            F.max(prior_order_age).alias("tenure"),
            F.count(prior_order_age).alias("order_days"),
            *[
                F.count_if(prior_order_age <= n).alias(f"order_days_{n}")
                for n in LOOK_BACK_DAYS
            ],
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("ordered_again"),
        )
        .filter("order_days > 0")
    )


def _build_features() -> list[Column]:
    # Expected number of order days since the last order, at the customer's historical order rate.
    expected_order_days = F.col("recency") * F.col("order_days") / F.col("tenure")
    lookback_cols = [f"order_days_{n}" for n in LOOK_BACK_DAYS]
    return [
        F.log1p(col)
        for col in (
            "recency",
            "tenure",
            "order_days",
            *lookback_cols,
            expected_order_days,
        )
    ]
