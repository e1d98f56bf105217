"""Connected components of a graph stored as an edge list.

This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of edges never grows, and even a long chain converges in a roughly
logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.plans.joins import lookup_join
from tickbars.workspace import materialize


def component_roots(input_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges = input_edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        edges = materialize(_large_star(_small_star(edges)))
        if _is_forest_of_stars(edges):
            return edges


def _find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_alias)).agg(
        F.min("root").alias("lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges, "node"), ["node"], spread="root"
    )
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges, "root")
    joined = lookup_join(edges, min_neighbours, ["root"], spread="node", how="left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "name"))
    degrees = endpoints.groupBy("name").agg(
        F.count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()
