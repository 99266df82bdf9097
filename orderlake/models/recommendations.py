"""Recommendations for products that a customer hasn't bought yet.

A purchase is modelled as two choices: a sub-category, by customer preference, and then a product
within it, by number of buyers. Preferences come from purchase history, smoothed towards global
popularity. This avoids both pairwise customer comparisons and a customer-product cross join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import in_date_range
from orderlake.lines import select_typed_columns
from orderlake.operators.dedup import latest_per_key
from orderlake.operators.ranking import top_n_per_group, with_preceding_sum
from orderlake.operators.skew import join_lookup
from orderlake.periods import Span
from orderlake.sources.workspace import materialize

# Weight of the global popularity prior, as an equivalent number of the customer's own purchases.
PRIOR_PURCHASES = 5


def recommend_products(
    lines_df: DataFrame, holdout_span: Span, limit: int
) -> DataFrame:
    """Return the top new products per customer, trained on orders before the holdout span.

    ``bought_later`` indicates whether the customer bought the product during the holdout span.
    """
    keys = ["customer_id", "product_id"]
    typed_df = select_typed_columns(
        lines_df.dropna(subset=keys), *keys, "sub_category", "order_date"
    )
    is_training = F.col("order_date") < holdout_span.first
    purchases_df = materialize(
        typed_df.groupBy(*keys).agg(
            F.bool_or(is_training).alias("owned"),
            F.bool_or(in_date_range("order_date", holdout_span)).alias("bought_later"),
        )
    )
    owned_df = purchases_df.filter("owned").select(*keys)
    popularity_df = materialize(
        _rank_products_by_popularity(owned_df, typed_df.filter(is_training))
    )

    new_products_df = (
        _score_candidates(owned_df, popularity_df, limit)
        .unionByName(purchases_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[F.max(name).alias(name) for name in ("score", "owned", "bought_later")])
        .filter("score IS NOT NULL AND owned IS NOT TRUE")
        .fillna({"bought_later": False})
    )
    top_df = top_n_per_group(
        new_products_df, ["customer_id"], [F.desc("score"), "product_id"], limit
    )
    return top_df.select("customer_id", "position", "product_id", "bought_later")


def _rank_products_by_popularity(
    owned_df: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Compute each product's rank (``place``) and ``share`` by buyers, per sub-category and overall.

    ``shelf`` is the sub-category, or null for the overall ranking. ``overall_share`` is the
    product's share in the overall ranking.
    """
    counts_df = (
        training_df.dropna(subset="sub_category")
        .groupBy("product_id", "sub_category")
        .count()
    )
    sub_categories_df = latest_per_key(counts_df, ["product_id"], ["count"]).drop(
        "count"
    )
    products_df = (
        owned_df.groupBy("product_id")
        .count()
        .join(sub_categories_df, "product_id", "left")
    )
    group_keys = F.array_distinct(F.array("sub_category", F.lit(None)))
    exploded_df = products_df.select(
        "product_id", "count", F.explode(group_keys).alias("shelf")
    )

    popularity_order = [F.desc("count"), "product_id"]
    ranked_df = with_preceding_sum(
        exploded_df, ["shelf"], popularity_order, F.lit(1), "place"
    )
    totals_df = ranked_df.groupBy("shelf").agg(F.sum("count").alias("total"))
    return join_lookup(ranked_df, totals_df, ["shelf"], "inner").select(
        "shelf",
        "place",
        "product_id",
        (F.col("count") / F.col("total")).alias("share"),
        (F.col("count") / owned_df.count()).alias("overall_share"),
    )


def _score_candidates(
    owned_df: DataFrame, popularity_df: DataFrame, limit: int
) -> DataFrame:
    """Score a superset of each customer's top new products.

    Scores decrease with rank within each ``shelf``. If a customer owns n of its products, the best
    new ones are among the top n + ``limit``, so lower ranks can be pruned safely.
    """
    owned_counts_df = (
        owned_df.join(popularity_df, "product_id")
        .groupBy("customer_id", "shelf")
        .count()
    )
    ranks = F.explode(F.sequence(F.lit(0), F.col("count") + (limit - 1)))
    candidates_df = join_lookup(
        owned_counts_df.withColumn("place", ranks),
        popularity_df,
        ["shelf", "place"],
        "inner",
    )
    preference_score = F.when(
        F.isnotnull("shelf"), F.col("count") * F.col("share")
    ).otherwise(0.0)
    score = preference_score + PRIOR_PURCHASES * F.col("overall_share")
    return candidates_df.select("customer_id", "product_id", score.alias("score"))
