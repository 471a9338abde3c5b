"""Distributed connected components for graphs that may not fit on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import join_lookup, materialize_and_measure
from holdfast.runtime import materialize_with_aggregates


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two non-null columns. In each iteration, every node takes its smallest neighbour as
    its parent. Parent edges are redirected to the grandparent, and other edges to the parents of their
    endpoints (Liu and Tarjan, "Simple concurrent labeling algorithms", 2019). The edge count never grows,
    path lengths halve, and high-degree nodes are only involved in aggregations and lookup joins.
    """
    edges, n_moved = _edges(
        input_edges, *map(F.col, input_edges.columns), moved=F.lit(True)
    )
    while n_moved:
        parents, _, can_broadcast = materialize_and_measure(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        for endpoint in ("high", "low"):
            edges = join_lookup(
                edges,
                parents.toDF(endpoint, f"{endpoint}_parent"),
                [endpoint],
                "left",
                can_broadcast,
            )
        is_parent_edge = F.col("low") == F.col("high_parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
        moved = ~is_parent_edge | F.col("low_parent").isNotNull()
        edges, n_moved = _edges(edges, src, F.coalesce("low_parent", "low"), moved)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> tuple[DataFrame, int]:
    """Materialize the distinct edges, excluding self-loops, and return them with the number that moved."""
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    edges = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    distinct_edges = edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
    materialized_edges, (n_moved,) = materialize_with_aggregates(
        distinct_edges, F.count_if("moved")
    )
    return materialized_edges, n_moved
