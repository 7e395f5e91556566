"""Connected components of an undirected graph."""

from pyspark.sql import Column, DataFrame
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

from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node in an edge list (`node`, `parent`) to the smallest node in its component.

    These root nodes have no output row. In each iteration, a node hooks onto its smallest
    neighbour, moves its other edges to that neighbour, and shortcuts to its grandparent (Liu and
    Tarjan, 2019). Path lengths halve, so few iterations are needed; each is materialized to shared
    scratch storage.
    """
    edges = materialize(_orient_edges(input_edges, col("node"), col("parent")), "links")
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("hook"))
        joined = join_salted(
            edges, min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        joined = join_salted(joined, min_parents, "node", like=edges)
        src = when(col("parent") == col("hook"), col("node")).otherwise(col("hook"))
        dst = coalesce("grandparent", "parent")
        edges = materialize(_orient_edges(joined, src, dst), "links")
    return edges


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return distinct edges directed from the larger node to the smaller, without self-loops."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    return df.filter(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter("side = 0 AND links > 1").isEmpty()
