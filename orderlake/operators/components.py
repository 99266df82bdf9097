"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).

The edge count never increases, and a chain of n nodes converges in about log n iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.skew import join_lookup
from orderlake.sources.workspace import materialize, materialize_and_discard


def link_by_shared_key(
    df: DataFrame, node_column: str, keys: Sequence[str]
) -> DataFrame:
    """Build ``(node, root)`` edges that connect all nodes sharing a key.

    Each node links to the key's minimum node, which gives the same connectivity as all pairs.
    """
    members_df = materialize(
        df.select(*keys, F.col(node_column).alias("node")).distinct()
    )
    shared_keys_df = (
        members_df.groupBy(*keys)
        .agg(F.min("node").alias("root"), F.count("*").alias("_nodes"))
        .filter("_nodes > 1")
    )
    return join_lookup(members_df, shared_keys_df, keys, "inner").select("node", "root")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph of ``(node, root)`` edges.

    Returns one row per non-root node, with its component's minimum node as ``root``.
    """
    oriented_df = edges_df.filter("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges_df = materialize(oriented_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize_and_discard(
            _small_star(_large_star(edges_df)).distinct(), edges_df
        )
    return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return join_lookup(edges_df, min_neighbours_df, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_lookup(
        edges_df, _find_min_neighbours(edges_df), ["node"], "inner"
    ).select(source_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter("points = 1 AND edges > 1").isEmpty()
