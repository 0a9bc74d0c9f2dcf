"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechprep.functions.rank import materialize

MAX_ROUNDS = 60


def _to_smallest(edges: DataFrame, keep_self: bool) -> DataFrame:
    """Link the ``other`` ends at each node to the smallest of them and the node itself."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    moved = edges.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.withColumnRenamed("least", "other")) if keep_self else moved


def components(edges: DataFrame) -> DataFrame:
    """node and component, its smallest node, for every node of ``edges`` (node, other).

    Turns by turns, every node links its larger neighbours, then its smaller ones, to the
    smallest node it knows, until only stars are left. Nothing is gathered per node but a
    minimum. Edges from a node to itself and repeated edges do not matter.
    """
    def down(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
                         ).filter("node > other").distinct()

    graph, before = materialize(down(edges)), None
    for _ in range(MAX_ROUNDS):
        both = graph.unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (graph.select(F.col("other").alias("node"), F.col("node").alias("other"))
                 .join(least, "node").select(F.col("other").alias("node"),
                                             F.least("node", "least").alias("other")))
        graph = materialize(down(_to_smallest(down(large), keep_self=True)))
        now = graph.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return graph.select("node", F.col("other").alias("component")).unionByName(
        graph.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
