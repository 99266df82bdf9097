"""Sales aggregations by day, month, product and customer group."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import in_date_range
from orderlake.functions.numbers import sum_or_zero
from orderlake.lines import deduplicate_lines
from orderlake.operators.calendar import fill_missing_days
from orderlake.operators.ranking import top_n_per_group
from orderlake.operators.recency import RECENCY_DAYS, is_recent
from orderlake.periods import Span
from orderlake.sources.workspace import materialize

MART_KEYS = ("country", "segment", "category")


def trailing_sales(
    lines: DataFrame, span: Span, lookback_days: Sequence[int] = RECENCY_DAYS
) -> DataFrame:
    """Compute daily sales per sub-category, with rolling totals, for each day in the span.

    Each rolling total covers the current day and the N preceding days.
    """
    daily_df = materialize(
        deduplicate_lines(lines, "sub_category", "order_date", "sales")
        .groupBy("sub_category", "order_date")
        .agg(F.count("*").alias("line_count"), F.sum("sales").alias("amount"))
    )
    filled_df = fill_missing_days(
        daily_df, ["sub_category"], "order_date", span.extended_back(max(lookback_days))
    )
    window = Window.partitionBy("sub_category").orderBy("order_date")
    rolling_sums = {
        f"amount_last_{n}_days": F.sum("amount").over(window.rowsBetween(-n, 0))
        for n in lookback_days
    }
    return filled_df.withColumns(rolling_sums).filter(F.col("order_date") >= span.first)


def monthly_sales(lines: DataFrame, keys: Sequence[str] = MART_KEYS) -> DataFrame:
    """Aggregate lines, orders, customers and amount by month and key, with prior-month amount."""
    monthly_df = (
        deduplicate_lines(
            lines, "order_date", *keys, "order_id", "customer_id", "sales"
        )
        .groupBy(F.trunc("order_date", "month").alias("order_month"), *keys)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customers"),
            sum_or_zero("sales").alias("amount"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("order_month")
    is_consecutive = F.add_months(F.lag("order_month").over(window), 1) == F.col(
        "order_month"
    )
    return monthly_df.withColumn(
        "previous_amount", F.when(is_consecutive, F.lag("amount").over(window))
    )


def best_sellers(lines: DataFrame, span: Span, limit: int) -> DataFrame:
    """Return each country's top ``limit`` products by sales amount within the span."""
    product_sales = (
        deduplicate_lines(lines, "country", "product_id", "order_date", "sales")
        .filter(in_date_range("order_date", span))
        .dropna(subset=["product_id", "sales"])
        .groupBy("country", "product_id")
        .agg(
            F.round(F.sum("sales"), 2).alias("amount"), F.count("*").alias("line_count")
        )
    )
    ranked_df = top_n_per_group(
        product_sales, ["country"], [F.desc("amount"), "product_id"], limit
    )
    return ranked_df.select("country", "position", "product_id", "amount", "line_count")


def recency_subtotals(
    lines: DataFrame, keys: Sequence[str], lookback_days: Sequence[int], as_of: date
) -> DataFrame:
    """Count recent lines and customers per lookback period, rolled up over the keys.

    ``group_level`` is the last key that a row is grouped by, or ``all`` for the grand total.
    """
    count_cols = {n: f"lines_{index}" for index, n in enumerate(lookback_days)}
    per_customer = (
        deduplicate_lines(
            lines, *keys, F.col("customer_id").alias("buyer"), "order_date"
        )
        .groupBy(*keys, "buyer")
        .agg(
            *[
                F.count_if(is_recent("order_date", as_of, n)).alias(c)
                for n, c in count_cols.items()
            ]
        )
    )
    grouping_sets = [[*keys[:depth], "buyer"] for depth in range(len(keys) + 1)]
    level_names = [F.when(F.grouping(key) == 0, key) for key in reversed(keys)]
    rollup_df = per_customer.groupingSets(grouping_sets, *keys, "buyer").agg(
        F.coalesce(*level_names, F.lit("all")).alias("group_level"),
        *[F.sum(name).alias(name) for name in count_cols.values()],
    )
    # The placeholder ensures a grand total even if the input is empty.
    placeholder = lines.sparkSession.sql("SELECT 'all' AS group_level")
    lookback_metrics = [
        F.struct(
            F.lit(n).alias("within_days"),
            sum_or_zero(name).alias("line_count"),
            F.count(F.when(F.col(name) > 0, F.col("buyer"))).alias("customers"),
        )
        for n, name in count_cols.items()
    ]
    return (
        rollup_df.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("group_level", *keys)
        .agg(F.array(*lookback_metrics).alias("thresholds"))
        .select("group_level", *keys, F.inline_outer("thresholds"))
    )
