"""Customer segmentation by ordering behaviour."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.customers.activity import get_lines_as_of
from orderlake.sources.workspace import materialize

FEATURE_COLUMNS = ("recency_days", "line_count", "spend")


def cluster_customers(
    lines_df: DataFrame, as_of: date, clusters: int, seed: int = 1
) -> DataFrame:
    """Return each customer's recency, line count, spend and k-means cluster.

    Features are log-transformed and standardised so that a few very large accounts don't
    dominate the clustering.
    """
    customers_df = materialize(
        get_lines_as_of(lines_df, as_of, "sales")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("line_count"),
            F.greatest(F.sum("sales"), F.lit(0.0)).alias("spend"),
        )
    )
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    stats = customers_df.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled_features:
        return customers_df.withColumn("cluster_no", F.lit(0))

    features_df = customers_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_no"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
