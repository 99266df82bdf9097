"""Change detection between two consecutive raw extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import in_date_range, strict_date
from orderlake.functions.numbers import sum_or_zero
from orderlake.functions.text import concat_matching_labels
from orderlake.lines import latest_lines, select_typed_columns
from orderlake.operators.columns import with_column_computed_once
from orderlake.operators.delta import multiset_difference
from orderlake.operators.skew import join_lookup
from orderlake.periods import Span
from orderlake.schema import FIELDS, TEXT_FIELDS
from orderlake.sources.workspace import materialize


def find_added_rows(current_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Return the multiset difference (``EXCEPT ALL``) of the next extract minus the current one.

    An extract covers few order dates, so most current rows are filtered out before the shuffle.
    """
    dates = materialize(next_df.select("order_date").distinct())
    return multiset_difference(
        next_df.select(*FIELDS), join_lookup(current_df, dates, ["order_date"], "semi")
    )


def build_change_feed(
    current_df: DataFrame, next_df: DataFrame, restated_range: Span
) -> DataFrame:
    """Return the lines that the next extract inserts, updates or deletes, keyed by ``row_id``.

    A line missing from the next extract is a delete only if it was ordered in the restated range.
    """
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert")
        .when(
            new.isNull(),
            F.when(
                in_date_range(strict_date(old["order_date"]), restated_range), "delete"
            ),
        )
        .when(~old.eqNullSafe(new), "update")
    )
    changed_columns = concat_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in TEXT_FIELDS}
    )
    return (
        with_column_computed_once(
            _join_latest_versions(current_df, next_df), "change_type", change_type
        )
        .dropna(subset="change_type")
        .select(
            "row_id",
            "change_type",
            F.coalesce(new, old)["order_id"].alias("order_id"),
            F.when(F.col("change_type") == "update", changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def compute_restated_sales(
    current_df: DataFrame, next_df: DataFrame, restated_range: Span
) -> DataFrame:
    """Compute line counts and amounts per order month, before and after applying the change feed.

    This shows which months' reported figures the next extract changes, and by how much. See
    :func:`build_change_feed` for how changes are detected.
    """
    old, new = F.col("old"), F.col("new")
    is_restated = in_date_range(
        strict_date(old["order_date"]), restated_range
    ).eqNullSafe(True)
    before_and_after = F.array(old, F.coalesce(new, F.when(~is_restated, old)))
    lines = (
        _join_latest_versions(current_df, next_df)
        .select(F.posexplode(before_and_after).alias("is_after", "line"))
        .dropna(subset="line")
        .select(F.col("is_after").cast("boolean"), "line.order_date", "line.sales")
    )
    lines = select_typed_columns(lines, "is_after", "order_date", "sales")
    conditions = {"before": ~F.col("is_after"), "after": F.col("is_after")}
    counts = [
        F.count_if(condition).alias(f"lines_{suffix}")
        for suffix, condition in conditions.items()
    ]
    amounts = [
        sum_or_zero(F.when(condition, F.col("sales"))).alias(f"amount_{suffix}")
        for suffix, condition in conditions.items()
    ]
    month = F.trunc("order_date", "month").alias("order_month")
    return lines.groupBy(month).agg(*counts, *amounts)


def _join_latest_versions(current_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Full outer join each extract's latest lines on ``row_id``, as ``old`` and ``new`` structs."""

    def select_latest_struct(extract: DataFrame, alias: str) -> DataFrame:
        latest = latest_lines(extract.select(*FIELDS, "file_id"))
        return latest.select("row_id", F.struct(*TEXT_FIELDS).alias(alias))

    return select_latest_struct(current_df, "old").join(
        select_latest_struct(next_df, "new"), "row_id", "full"
    )
