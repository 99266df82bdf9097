"""Customer activity metrics: order recency, RFM scores and cohort retention."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import in_date_range
from orderlake.functions.numbers import sum_or_zero
from orderlake.lines import deduplicate_lines, select_typed_columns
from orderlake.operators.ranking import with_preceding_sum
from orderlake.operators.recency import RECENCY_DAYS, is_recent
from orderlake.periods import Span
from orderlake.sources.workspace import materialize

SCORE_BANDS = 5


def count_orders_by_recency(
    lines: DataFrame, as_of: date, lookback_days: Sequence[int] = RECENCY_DAYS
) -> DataFrame:
    """Count each customer's distinct orders (not lines) per lookback window and in total."""
    order_date = F.col("order_date")
    orders = (
        select_typed_columns(lines, "customer_id", "order_id", "order_date")
        .groupBy("customer_id", "order_id")
        .agg(
            F.max(order_date).alias("latest"),
            F.max(F.when(order_date <= as_of, order_date)).alias("latest_past"),
        )
    )
    recent_orders = {
        n: F.when(is_recent("latest", as_of, n), F.col("order_id"))
        for n in lookback_days
    }
    return orders.groupBy("customer_id").agg(
        *[
            F.count(order).alias(f"orders_last_{n}_days")
            for n, order in recent_orders.items()
        ],
        F.count("order_id").alias("total_orders"),
        F.max("latest_past").alias("last_order_date"),
    )


def get_lines_as_of(lines: DataFrame, as_of: date, *columns: str) -> DataFrame:
    """Return the deduplicated lines that have a customer id and were ordered by ``as_of``.

    The result has ``customer_id``, ``order_date`` and the given columns.
    """
    customer_lines = lines.dropna(subset="customer_id")
    deduplicated = deduplicate_lines(
        customer_lines, "customer_id", "order_date", *columns
    )
    return deduplicated.filter(F.col("order_date") <= as_of)


def compute_rfm_scores(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value, with their quintile scores."""
    customers = materialize(
        get_lines_as_of(lines, as_of, "order_id", "sales")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("frequency"),
            F.round(sum_or_zero("sales"), 2).alias("monetary"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    return customers.withColumns(_quantile_scores(customers, metrics))


def compute_cohort_retention(lines: DataFrame, date_range: Span) -> DataFrame:
    """Compute the share of each monthly cohort that orders in its first and each later month."""
    # The size of each collected set is bounded by the number of months in the date range.
    months = F.collect_set(F.trunc("order_date", "month")).alias("months")
    cohort = F.array_min("months").alias("cohort_month")
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_counts = (
        select_typed_columns(lines, "customer_id", "order_date")
        .filter(F.isnotnull("customer_id") & in_date_range("order_date", date_range))
        .groupBy("customer_id")
        .agg(months)
        .select(cohort, F.explode("months").alias("month"))
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": F.col("active_customers") / cohort_size,
        }
    )


def _quantile_scores(
    customers: DataFrame, metrics: Mapping[str, Column]
) -> dict[str, Column]:
    """Build a quantile score expression for each metric.

    The score is 1 plus the number of full quantile bands of customers with a strictly lower value.
    Only each band's lower bound is collected, so the customers are never sorted or joined.
    """
    values = F.array(*[metric.cast("double") for metric in metrics.values()])
    unpivoted = customers.select(F.posexplode(values).alias("measure", "value"))
    counts = unpivoted.groupBy("measure", "value").count()
    lower_bounds = (
        with_preceding_sum(counts, ["measure"], ["value"], F.col("count"), "worse")
        .withColumn(
            "score", F.expr(f"1 + ({SCORE_BANDS} * worse) div {customers.count() or 1}")
        )
        .groupBy("measure", "score")
        .agg(F.min("value"))
        .collect()
    )
    names = list(metrics)
    scores = {name: F.lit(1) for name in names}
    for metric_index, score, lower_bound in sorted(lower_bounds):
        name = names[metric_index]
        scores[name] = F.when(metrics[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return scores
