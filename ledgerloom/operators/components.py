"""Connected components of a large undirected graph with DataFrame joins and aggregations.

Uses the alternating large-star / small-star rounds (Kiveris et al., 2014):
each round is a few map-side-combined ``min`` aggregations and joins, the
graph shrinks towards one star per component around its smallest node, and
the number of rounds grows with log^2 of the graph size, not with its
diameter.  No component is ever gathered into one task: a hub node's
neighbours are reduced by partial aggregation before they are shuffled.
Lineage is cut every round with a reliable checkpoint in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import shared_dir


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link larger neighbours to the smallest one; each edge stands once, from its larger end to its smaller one."""
    m = e.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return e.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(lower: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; never more edges than before."""
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _undirected(spokes.unionByName(m.select("u", F.col("m").alias("v"))))


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Map every node of ``edges(u, v)`` to the smallest node of its component.

    Returns ``(node, component)``.  Node ids must be comparable (strings here).
    """
    shared_dir(edges.sparkSession)
    e = _undirected(edges.select(F.col("u"), F.col("v")).dropna()).checkpoint()
    prev_sig = None
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        sig = e.agg(F.count(F.lit(1)).alias("n"),
                    F.expr("bit_xor(xxhash64(u, v))").alias("h")).collect()[0]
        if prev_sig is not None and tuple(sig) == tuple(prev_sig):
            break
        prev_sig = sig
    else:
        raise RuntimeError("connected components did not converge")
    comp = e.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("node"), F.least("u", "m").alias("component"))
    roots = comp.select(F.col("component").alias("node")).distinct() \
        .join(comp, "node", "left_anti").select("node", F.col("node").alias("component"))
    return comp.unionByName(roots)
