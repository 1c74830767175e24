"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it: the larger neighbours, or the smaller ones and itself."""
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        around = around.union(edges.select("b", "a"))
    least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    linked = around.join(least, "node")
    if large:
        linked = linked.where("other > node").select("other", "root")
    else:
        linked = linked.select("other", "root").union(least.select("node", "root"))
    return linked.toDF("a", "b").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, a table of two id columns.

    A component's id is its least node. Direction, repeated links and order
    don't matter; links of a node with itself or with null are left out. The
    edges are those of the last round, so a round costs no more than the input.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = stored(_star(_star(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
