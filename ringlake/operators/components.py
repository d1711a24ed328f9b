"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the longest path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ringlake.operators.joins import skew_join
from ringlake.scratch import materialize


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component.

    Root nodes have no row of their own.
    """
    endpoints = [
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    ]
    edges = materialize(edge_list.select(*endpoints).filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = skew_join(edges, min_neighbours, "root")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = skew_join(edges, min_neighbours, "node", "inner")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    node_status = endpoints.groupBy("id").agg(
        ((count("*") > 1) & (F.max("points") == 1)).alias("open")
    )
    return node_status.filter("open").isEmpty()
