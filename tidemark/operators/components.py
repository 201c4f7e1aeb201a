"""Connected components of an edge list, as rounds of DataFrame joins.

The large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): every round is a grouped
minimum and a join, and the number of rounds grows with the logarithm of
the component size, not with its diameter. Each round's edges are
checkpointed to the shared folder, so lineage stays short and a lost
executor only repeats the current round.

Node ids may be any comparable type (numbers, or structs compared field
by field); every component is labelled by its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ids import stable


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges).where(F.col("src") != F.col("dst")).distinct()
    mins = sym.groupBy("src").agg(F.min("dst").alias("_m"))
    mins = mins.select("src", F.least(F.col("src"), F.col("_m")).alias("_m"))
    return (sym.join(mins, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges).distinct()
    down = sym.where(F.col("dst") <= F.col("src"))
    mins = down.groupBy("src").agg(F.min("dst").alias("_m"))
    mins = mins.select("src", F.least(F.col("src"), F.col("_m")).alias("_m"))
    moved = down.join(mins, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return moved.unionByName(mins.select("src", F.col("_m").alias("dst"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node that appears in ``edges`` (columns src, dst)."""
    current = stable(edges.select("src", "dst").distinct())
    changed = True
    while changed:
        nxt = stable(_small_star(_large_star(current)))
        # Both edge sets are distinct, so they are equal exactly when every
        # edge of their union appears twice: one job decides convergence.
        changed = not (current.unionAll(nxt).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_k"))
                   .where(F.col("_k") != 2).isEmpty())
        current = nxt
    both = _both_ways(current)
    return both.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.min("src")).alias("label"))
