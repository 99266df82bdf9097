"""Queries that train and score each model on a directory of archived tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlake.models.behaviour import cluster_customers
from orderlake.models.forecast import forecast_sales
from orderlake.models.recommendations import recommend_products
from orderlake.models.repeat_purchase import predict_repeat_purchases
from orderlake.models.shipping_days import predict_shipping_days
from orderlake.periods import MODEL_CUTOFF_DATE, REPORTING_SPAN, RUN_DATE, Span
from orderlake.sources.readers import read_table

SHIPPING_CUT_OFF = date(2024, 10, 1)


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily sales per category."""
    training_span = Span(REPORTING_SPAN.first, MODEL_CUTOFF_DATE - timedelta(1))
    return forecast_sales(
        read_table(spark, data_dir, "order_lines"), training_span, horizon_days=28
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 30-day repeat purchase probability and the actual outcome."""
    lines_df = read_table(spark, data_dir, "order_lines")
    return predict_repeat_purchases(lines_df, MODEL_CUTOFF_DATE, horizon_days=30)


def shipping_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to ship for recent orders and orders without a valid ship date."""
    return predict_shipping_days(
        read_table(spark, data_dir, "order_lines"), SHIPPING_CUT_OFF
    )


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, activity and spend."""
    return cluster_customers(
        read_table(spark, data_dir, "order_lines"), RUN_DATE, clusters=5
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer and flag those bought in the holdout month."""
    holdout_span = Span(MODEL_CUTOFF_DATE, REPORTING_SPAN.last)
    return recommend_products(
        read_table(spark, data_dir, "order_lines"), holdout_span, limit=5
    )
