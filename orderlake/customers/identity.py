"""Identity resolution: cluster the customer ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import is_blank
from orderlake.operators.components import connected_components, link_by_shared_key
from orderlake.operators.skew import join_lookup

_SPACES = "\N{SPACE}\N{NO-BREAK SPACE}"


def resolve_customer_identities(lines: DataFrame) -> DataFrame:
    """Return each customer id with its cluster id (the cluster's lowest id) and cluster size.

    Two ids are linked if they have orders with the same name (ignoring case and spaces) and the
    same postal code. Clusters are the connected components of the resulting graph.
    """
    customer_lines = lines.filter(~is_blank(F.col("customer_id")))
    name_key = F.translate(F.lower("customer_name"), _SPACES, "")
    keyed_lines = customer_lines.withColumn("name_key", name_key)
    matchable_lines = keyed_lines.filter("name_key != '' AND postal_code != ''")
    edges = link_by_shared_key(
        matchable_lines, "customer_id", ["name_key", "postal_code"]
    )
    members = connected_components(edges).toDF("customer_id", "cluster_id")

    sizes = members.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    roots = sizes.withColumn("customer_id", F.col("cluster_id"))
    clustered = join_lookup(members, sizes, ["cluster_id"], "inner").unionByName(roots)
    return (
        customer_lines.select("customer_id")
        .distinct()
        .join(clustered, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
