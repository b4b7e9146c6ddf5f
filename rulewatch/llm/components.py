"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign every node of ``edges(a, b)`` the smallest node it is connected to.

    Returns ``node`` and ``component``, one row per node that has an edge to another node.
    Nodes may be of any orderable type; edges with a null end are left out.

    Alternates two steps until the edges no longer change: each node links its larger
    neighbours to its smallest neighbour, then each node links its smaller neighbours to
    the smallest of them. The edge count never grows, and long chains shrink by a constant
    factor each time. Every round is checkpointed, so a lost executor costs no more than
    the round it was lost in.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        linked = edges.join(lowest, "a")
        edges = (linked.select("a", F.col("low").alias("b"))
                 .unionByName(linked.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                 .distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
