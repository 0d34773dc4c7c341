"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tillwise.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each connected ``node`` in a two-column edge list with the smallest node in its ``component``."""
    edges = materialize(_edges(edge_list, *edge_list.columns))
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    assignments = edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    )
    return assignments.distinct()


def _edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered_edges = df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    return ordered_edges.filter(col("high") != col("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = edges.join(min_neighbours, col("low") == col("node"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    endpoints = edges.join(min_neighbours, "high").select(
        explode(array("high", "low")).alias("node"), "lowest"
    )
    return _edges(endpoints, "node", "lowest")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1, which leaves nothing to merge."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.min("end").alias("first_end")
    )
    return degrees.filter((col("first_end") == 0) & (col("edges") > 1)).isEmpty()
