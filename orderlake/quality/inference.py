"""Profile how type inference would affect the landed exports, which the lake reads as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.names import quoted
from orderlake.functions.numbers import TYPE_WIDENING_ORDER, narrowest_type, sum_or_zero
from orderlake.operators.columns import with_column_computed_once


def profile_type_inference(df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column and count the values a round-trip cast would alter.

    For example, a postal code inferred as a number loses its leading zeros. Spark's schema
    inference finds the same numeric types, but can't split files that may have multiline fields.
    """
    names, declared_types = map(list, zip(*df.dtypes))
    string_values = F.array(*[F.col(quoted(name)).cast("string") for name in names])
    text, type_rank = F.col("text"), F.col("rung")
    cells = df.select(F.posexplode(string_values).alias("index", "text"))
    cells = with_column_computed_once(
        cells, "rung", F.when(text.isNotNull(), narrowest_type(text))
    )

    def count_altered_values(data_type: str) -> Column:
        fits_type = type_rank <= TYPE_WIDENING_ORDER.index(data_type)
        return F.count_if(fits_type & (text.try_cast(data_type).cast("string") != text))

    max_rank = F.coalesce(F.max(type_rank), F.lit(TYPE_WIDENING_ORDER.index("string")))
    profile_df = cells.groupBy("index").agg(
        F.get(F.lit(names), "index").alias("column_name"),
        F.get(F.lit(declared_types), "index").alias("declared_type"),
        F.get(F.lit(list(TYPE_WIDENING_ORDER)), max_rank).alias("inferred_type"),
        F.count(text).alias("filled_values"),
        F.get(F.array(*map(count_altered_values, TYPE_WIDENING_ORDER)), max_rank).alias(
            "altered_values"
        ),
    )
    return profile_df.drop("index")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type, text length and row, null and distinct counts.

    ``text_length`` is the total number of code points in a string column, and null for other
    types. Values are pre-aggregated before the shuffle, so frequent values are cheap. Empty input
    produces an empty result.
    """
    names, types = map(list, zip(*df.dtypes))
    columns = [F.col(quoted(name)) for name in names]
    # Adding zero normalizes -0.0 to 0.0 in double columns.
    normalized = [
        value + 0 if dtype == "double" else value
        for value, dtype in zip(columns, types)
    ]
    cells = df.select(
        F.posexplode(F.array(*[value.cast("string") for value in normalized]))
    )
    value = F.col("col")
    frequency = F.col("count")
    data_type = F.get(F.lit(types), "pos")
    return (
        cells.groupBy("pos", "col")
        .count()
        .groupBy("pos")
        .agg(
            (F.col("pos") + 1).alias("position"),
            F.get(F.lit(names), "pos").alias("column_name"),
            data_type.alias("data_type"),
            F.sum(frequency).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(
                data_type == "string", sum_or_zero(F.length(value) * frequency)
            ).alias("text_length"),
        )
        .drop("pos")
    )
