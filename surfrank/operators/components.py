"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.session import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a vertex to the smallest vertex in its neighbourhood."""
    both = edges.union(edges.select("low", "high"))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    above = both.where("low > high")
    return above.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its lower neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    lower = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Return ``id, component`` for every vertex on an edge between two different vertices.

    ``edges`` has two columns of 64-bit ids in any order; repeated rows, self-loops and rows
    with a null end are ignored. ``component`` is the smallest id that can be reached. Large
    and small stars alternate until the edges form a forest of stars, after a number of
    steps that grows with the logarithm of the longest path. A hot vertex meets only
    aggregates with partial sums and joins that adaptive execution splits.
    """
    space = Workspace(spark, "components")
    a, b = (F.col(f"`{c}`").cast("long") for c in edges.columns[:2])
    current = space.save(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (a != b).alias("real")).where("real").select("high", "low").distinct(), "step0"
    )
    seen = None
    step = 0
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        step += 1
        following = space.save(_small_star(_large_star(current)), f"step{step}")
        space.drop(f"step{step - 1}")
        current = following
    roots = current.select(F.col("low").alias("id")).distinct()
    return current.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        roots.select("id", F.col("id").alias("component"))
    )
