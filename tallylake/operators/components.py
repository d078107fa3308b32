"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the
edge count or collects an adjacency list, and path lengths shrink geometrically with each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallylake.operators.joins import null_safe_join
from tallylake.scratch import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its ``component``.

    The smallest node of each component has no output row, so isolated nodes are omitted too.
    """
    endpoints = greatest(*edge_list.columns).alias("high"), least(
        *edge_list.columns
    ).alias("low")
    edges = checkpoint(
        edge_list.select(*endpoints).filter(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = null_safe_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = null_safe_join(edges, _min_neighbours(edges, "high"), ["high"])
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("end") == "high").alias("has_lesser")
    )
    return degrees.filter(col("has_lesser") & (col("edges") > 1)).isEmpty()
