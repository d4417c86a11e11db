"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.session import cut_lineage


def _to_smallest(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them: the larger ones
    (large) or the smaller ones and the node itself."""
    if large:
        edges = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    tied = edges.join(smallest, "u")
    if large:
        return tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return tied.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(smallest.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for edges (u, v)
    with u > v; roots themselves have no row. Alternates large-star and
    small-star steps, so a chain of n nodes takes about log n rounds, and a hub
    is aggregated before the shuffle."""
    edges, state = cut_lineage(edges.distinct(), "components"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
        edges = cut_lineage(_to_smallest(_to_smallest(edges, True), False), "components")
