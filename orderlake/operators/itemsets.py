"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth can't limit itemset size, so a few large, similar baskets produce exponentially
many itemsets. Extending itemsets one item at a time allows stopping at the requested size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.skew import repartition_for_fanout
from orderlake.sources.workspace import discard, materialize, materialize_and_discard

ITEMS_PER_CHUNK = 16


def frequent_itemsets(
    basket_items_df: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find the itemsets of size 2 to ``max_size`` that occur in at least ``min_baskets`` baskets.

    ``basket_items_df`` has one row per ``basket`` and ``item``, and is scanned twice. Returns each
    itemset's sorted ``items`` and its support count, ``baskets``.

    Infrequent items are pruned first, leaving at most rows / ``min_baskets`` items. This bounds the
    basket size, and the bound doesn't grow with the data if the threshold scales with it. Only
    frequent itemsets are extended, and candidate counts are partially aggregated before the shuffle.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")

    def find_frequent(df: DataFrame, column: str) -> DataFrame:
        support_df = df.groupBy(column).agg(F.count("*").alias("baskets"))
        return materialize(support_df.filter(F.col("baskets") >= min_baskets))

    baskets_df = materialize(
        basket_items_df.join(
            find_frequent(basket_items_df, "item"), "item", "left_semi"
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("later"))
        .filter(F.size("later") > 1)
        .select(F.slice("later", 1, 0).alias("items"), "later")
    )
    occurrences_df = _filter_extendable_itemsets(_build_singleton_itemsets(baskets_df))
    itemset_dfs, materialized_df = [], baskets_df
    for size in range(2, max_size + 1):
        candidates_df = _extend_itemsets(occurrences_df)
        itemset_dfs.append(find_frequent(candidates_df, "items"))
        if size < max_size:
            frequent_df = candidates_df.join(itemset_dfs[-1], "items", "left_semi")
            occurrences_df = materialized_df = materialize_and_discard(
                _filter_extendable_itemsets(frequent_df), materialized_df
            )
    discard(materialized_df)
    return reduce(DataFrame.unionByName, itemset_dfs)


def _build_singleton_itemsets(baskets_df: DataFrame) -> DataFrame:
    """Build one single-item itemset per item, first chunking and repartitioning large baskets."""
    is_large = F.size("later") > ITEMS_PER_CHUNK
    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.size("later"), F.lit(ITEMS_PER_CHUNK))
    )
    suffix = F.slice("later", F.col("start"), F.size("later")).alias("later")
    chunks_df = (
        baskets_df.filter(is_large)
        .withColumn("start", chunk_starts)
        .select("items", suffix)
    )
    balanced_df = baskets_df.filter(~is_large).unionByName(
        repartition_for_fanout(chunks_df, ["later"])
    )
    return _extend_itemsets(balanced_df).filter(F.col("place") < ITEMS_PER_CHUNK)


def _extend_itemsets(occurrences_df: DataFrame) -> DataFrame:
    """Extend each itemset by one item, emitting a row for each subsequent item in its basket."""
    exploded_df = occurrences_df.select(
        "*", F.posexplode("later").alias("place", "item")
    )
    return exploded_df.select(
        F.array_append("items", F.col("item")).alias("items"), "later", "place"
    )


def _filter_extendable_itemsets(extended_df: DataFrame) -> DataFrame:
    remaining_items = F.slice("later", F.col("place") + 2, F.size("later")).alias(
        "later"
    )
    return extended_df.filter(F.col("place") + 1 < F.size("later")).select(
        "items", remaining_items
    )
