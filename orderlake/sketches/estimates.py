"""Estimates based on Spark's mergeable sketches and on hashes. All rows are read, not sampled."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import in_date_range
from orderlake.functions.keys import hash64
from orderlake.functions.names import quoted
from orderlake.lines import (
    deduplicate_lines,
    select_order_headers,
    select_typed_columns,
    parse_lines,
)
from orderlake.operators.calendar import fill_missing_days
from orderlake.operators.delta import count_copies_per_side
from orderlake.operators.recency import RECENCY_DAYS, is_recent
from orderlake.periods import Span
from orderlake.schema import ORDER_HEADER_COLUMNS

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The square root of one million tasks, which gives both merge levels the same fan-in at that scale.
SKETCH_GROUPS = 1_000


def estimate_active_customers(
    lines: DataFrame, span: Span, lookback_days: Sequence[int] = RECENCY_DAYS
) -> DataFrame:
    """Estimate, for each day in the span, the distinct customers on that day and the N days before.

    Builds one HyperLogLog sketch per order date, so only sketches are replicated to later dates.
    """
    max_lookback = max(lookback_days)
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_PRECISION).alias("sketch")
    calendar_dates = F.explode(
        F.sequence("order_date", F.date_add("order_date", max_lookback))
    )

    def estimate_distinct(n: int) -> Column:
        recent_sketch = F.when(
            is_recent("order_date", F.col("calendar_date"), n), F.col("sketch")
        )
        return F.hll_sketch_estimate(F.hll_union_agg(recent_sketch, True))

    estimates = (
        select_typed_columns(lines, "customer_id", "order_date")
        .filter(
            F.isnotnull("customer_id")
            & in_date_range("order_date", span.extended_back(max_lookback))
        )
        .groupBy("order_date")
        .agg(sketch)
        .withColumn("calendar_date", calendar_dates)
        .groupBy("calendar_date")
        .agg(
            *[
                estimate_distinct(n).alias(f"customers_last_{n}_days")
                for n in lookback_days
            ]
        )
    )
    return fill_missing_days(estimates, [], "calendar_date", span)


def estimate_amount_quantiles(
    lines: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return the count and the named approximate quantiles of line amounts per sub-category."""
    estimates = F.percentile_approx(
        "sales", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        deduplicate_lines(lines, "sub_category", "sales")
        .groupBy("sub_category")
        .agg(
            F.count("sales").alias("amount_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
        .filter("amount_count > 0")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values in each text column that account for at least ``min_share`` of all rows.

    Values below half that share are never reported. A single scan builds a frequent-items sketch
    per column, sized to keep the count error under a tenth of the share, and no keys are shuffled.
    Sketches are merged in two levels so that no single task has to merge all of them.
    """
    top_k = math.ceil(2 / min_share) + 1
    max_items_tracked = math.ceil(40 / min_share)

    def build_sketch_sql(operation: str, name: str) -> str:
        return f"approx_top_k_{operation}({quoted(name)}, {max_items_tracked})"

    grouped = df.withColumn("_group", F.spark_partition_id() % SKETCH_GROUPS).groupBy(
        "_group"
    )
    partial_sketches = [
        F.expr(build_sketch_sql("accumulate", name)).alias(name) for name in columns
    ]
    top_items = [
        F.expr(f"approx_top_k_estimate({build_sketch_sql('combine', name)}, {top_k})")
        for name in columns
    ]
    top_items_by_column = F.map_from_arrays(F.lit(list(columns)), F.array(*top_items))
    return (
        grouped.agg(F.count("*").alias("_rows"), *partial_sketches)
        .groupBy(F.lit(True))
        .agg(F.sum("_rows").alias("all_rows"), top_items_by_column.alias("by_column"))
        .select("all_rows", F.explode("by_column").alias("column_name", "top"))
        .select(
            "all_rows",
            "column_name",
            F.inline("top").alias("key_value", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("all_rows"))
        .dropna(subset="key_value")
        .drop("all_rows")
    )


def estimate_pending_headers(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate how many order headers the next load would append per month of the landed lines.

    Headers are compared by a 64-bit hash, so rare collisions are the only source of error. Sketch
    subtraction is unsuitable: its error grows with the month's size, while new headers may be few.
    """

    def hash_headers(headers: DataFrame) -> DataFrame:
        return headers.select(
            "year", "month", hash64(ORDER_HEADER_COLUMNS).alias("header")
        )

    return (
        count_copies_per_side(
            hash_headers(select_order_headers(parse_lines(lines))),
            hash_headers(history),
        )
        .groupBy("year", "month")
        .agg(
            F.sum("new_copies").alias("source_rows"),
            F.count_if(F.col("old_copies") == 0).alias("estimated_new"),
        )
        .filter("source_rows > 0")
    )
