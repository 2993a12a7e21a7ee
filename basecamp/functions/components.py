"""Connected components of a graph given as an edge table.

Alternates the large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): each step points neighbours at the
smallest node around them, so a chain of n nodes settles after about log2(n)
rounds.  Every round is grouped minimums and equi-joins over the edge table,
checkpointed to the shared checkpoint folder; the Spark driver only reads one
row of counters per round, and the loop ends when the edges stop changing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basecamp.sources.storage import checkpoint_dir


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every first node."""
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = _nearest(both).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = _nearest(edges)
    moved = edges.join(nearest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(nearest.withColumnRenamed("m", "b")).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has an edge to another node.

    Self-loops and edges with a NULL end are ignored; nodes without edges do
    not appear.
    """
    checkpoint_dir(edges.sparkSession)
    star = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
        .checkpoint()
    )
    state = _state(star)
    while True:
        star = _small_star(_large_star(star)).checkpoint()
        before, state = state, _state(star)
        if state == before:
            break
    members = star.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
