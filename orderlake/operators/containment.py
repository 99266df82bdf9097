"""Set containment: find subsets of earlier sets without pairwise comparison."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.skew import join_lookup
from orderlake.sources.workspace import materialize


def find_first_supersets(
    members_df: DataFrame, element_cols: Sequence[str]
) -> DataFrame:
    """Find the lowest-id superset of each set that is contained in a set with a lower id.

    ``members_df`` has one row per ``set_id`` and element, and is scanned several times. Returns
    ``set_id`` and ``superset_id``.

    A set with the first occurrence of any element has no earlier superset, which prunes most sets.
    Each remaining candidate tracks a lower bound on its superset id. Each iteration finds, per
    element, the first set containing it at or above that bound. If all ids match, that set is the
    superset; otherwise their maximum becomes the next bound. An iteration is linear in the row
    count, and one or two are usually enough.
    """
    first_sets_df = members_df.groupBy(*element_cols).agg(
        F.min("set_id").alias("set_id")
    )
    candidates_df = join_lookup(
        members_df, first_sets_df.select("set_id").distinct(), ["set_id"], "left_anti"
    )
    candidates_df = materialize(candidates_df)
    postings_df = join_lookup(
        members_df,
        candidates_df.select(*element_cols).distinct(),
        element_cols,
        "left_semi",
    )

    probes_df = candidates_df.withColumn(
        "bound", F.lit(None).cast(members_df.schema["set_id"].dataType)
    )
    result_dfs = []
    while True:
        bounds_df = materialize(
            _compute_next_bounds(probes_df, postings_df, element_cols).filter(
                "bound < set_id"
            )
        )
        result_dfs.append(
            bounds_df.filter("agreed").select(
                "set_id", F.col("bound").alias("superset_id")
            )
        )
        unresolved_df = bounds_df.filter("NOT agreed").drop("agreed")
        if unresolved_df.isEmpty():
            return reduce(DataFrame.unionByName, result_dfs)
        probes_df = join_lookup(candidates_df, unresolved_df, ["set_id"], "inner")


def _compute_next_bounds(
    probes_df: DataFrame, postings_df: DataFrame, element_cols: Sequence[str]
) -> DataFrame:
    """Per probe set, return the maximum of its elements' next set ids and whether they all match."""
    set_id = F.col("set_id")
    markers_df = postings_df.select(
        *element_cols, set_id.alias("bound"), set_id.alias("holder")
    )
    # Each window partition has at most two rows per set, however often a set repeats the element.
    element_window = Window.partitionBy(*element_cols).orderBy(
        F.desc_nulls_last("bound")
    )
    return (
        probes_df.unionByName(markers_df, allowMissingColumns=True)
        .withColumn("holder", F.min("holder").over(element_window))
        .filter(F.col("set_id").isNotNull())
        .groupBy("set_id")
        .agg(
            F.max("holder").alias("bound"),
            (F.min("holder") == F.max("holder")).alias("agreed"),
        )
    )
