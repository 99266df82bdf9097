"""Market basket analysis of products that are frequently ordered together."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.itemsets import frequent_itemsets
from orderlake.sources.workspace import materialize


def product_sets(
    lines: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 2000),
    max_size: int = 4,
) -> DataFrame:
    """Return the product sets that meet both the minimum basket count and the minimum support."""
    basket_items = lines.select("order_id", "product_id").toDF("basket", "item")
    basket_items = materialize(basket_items.dropna().distinct())
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    return frequent_itemsets(basket_items, min_count, max_size).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )
