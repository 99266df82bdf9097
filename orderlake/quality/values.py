"""Profile raw field values and detect conflicts between the lines of an order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.keys import hash64
from orderlake.functions.names import quoted
from orderlake.functions.numbers import sum_or_zero
from orderlake.lines import deduplicate_lines
from orderlake.operators.skew import join_lookup
from orderlake.sources.workspace import materialize

# Raw fields that all lines of an order should share, mapped to their distinct-count column names.
_HEADER_FIELD_COUNTS = {
    "order_date": "order_dates",
    "ship_date": "ship_dates",
    "ship_mode": "ship_modes",
    "city": "cities",
    "customer_id": "customers",
}


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, padded and distinct counts, length range and mode for each text column.

    A single scan counts the values of all columns; every metric is derived exactly from the counts.
    """
    # Placeholders ensure one output row per column even if the input is empty.
    placeholders = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS index"
    )
    counts = _value_counts(df, columns).unionByName(
        placeholders, allowMissingColumns=True
    )

    value, count = F.col("value"), F.col("count")
    is_padded = value.startswith(" ") | value.endswith(" ")
    most_frequent = _most_frequent_value()
    profile = counts.groupBy("index").agg(
        F.get(F.lit(list(columns)), "index").alias("column_name"),
        sum_or_zero(F.when(value.isNull(), count)).alias("null_count"),
        sum_or_zero(F.when(is_padded, count)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["fewer"], F.lit(0)).alias("top_count"),
    )
    return profile.drop("index")


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map values that differ only in case or surrounding spaces to their most frequent spelling.

    The lake compares strings exactly, so each variant duplicates a customer or an order header.
    """
    counts = (
        _value_counts(df, columns)
        .dropna()
        .withColumn("folded", F.lower(F.trim("value")))
    )
    join_keys = ["index", "folded"]
    canonical_df = counts.groupBy(*join_keys).agg(
        _most_frequent_value()["value"].alias("usual_value")
    )
    return (
        join_lookup(counts, canonical_df, join_keys, "inner")
        .filter("value != usual_value")
        .select(
            F.get(F.lit(list(columns)), "index").alias("column_name"),
            F.col("value").alias("raw_value"),
            "usual_value",
            F.col("count").alias("row_count"),
        )
    )


def find_conflicting_orders(lines: DataFrame) -> DataFrame:
    """Return orders whose lines differ in a header field, with each field's distinct count.

    Null counts as a value. A first pass keeps only the min and max hash per order to find the few
    that conflict, so the five distinct counts are computed only for those orders.
    """
    keyed_lines = lines.dropna(subset="order_id")
    conflicting_orders = (
        keyed_lines.select("order_id", hash64(_HEADER_FIELD_COUNTS).alias("variant"))
        .groupBy("order_id")
        .agg((F.min("variant") != F.max("variant")).alias("conflicts"))
        .filter("conflicts")
    )
    raw_headers = deduplicate_lines(
        keyed_lines, "order_id", *map(F.col, _HEADER_FIELD_COUNTS)
    )
    distinct_counts = [
        F.count_distinct(F.array(field)).alias(name)
        for field, name in _HEADER_FIELD_COUNTS.items()
    ]
    return (
        join_lookup(
            raw_headers, materialize(conflicting_orders), ["order_id"], "left_semi"
        )
        .groupBy("order_id")
        .agg(F.count("*").alias("line_count"), *distinct_counts)
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each ``value`` per column ``index``, in a single scan."""
    unpivoted_df = df.select(
        F.posexplode(F.array(*map(quoted, columns))).alias("index", "value")
    )
    return unpivoted_df.groupBy("index", "value").count()


def _most_frequent_value() -> Column:
    """Aggregate value counts into the mode (``value``) and its negated count (``fewer``).

    Nulls are ignored, and ties resolve to the lowest value.
    """
    return F.min(
        F.when(
            F.isnotnull("value"), F.struct((-F.col("count")).alias("fewer"), "value")
        )
    )
