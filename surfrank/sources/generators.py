"""Distributed generators of the chain graphs used to check ranking by hand.

``k`` chains of ``k`` vertices over ids ``1..k*k``; vertex ``j`` links to ``j + 1`` unless
``j`` is the last of its chain (``j % k == 0``). Rank then depends only on the position in
the chain, which makes exact expected values easy to derive. Both generators are
``spark.range`` plans, so the graph is built on the executors, never on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _check(k: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")


def chain_vertices(spark: SparkSession, k: int) -> DataFrame:
    _check(k)
    return spark.range(1, k * k + 1).select(F.col("id").cast("bigint").alias("id"))


def chain_edges(spark: SparkSession, k: int) -> DataFrame:
    """``(src, dst)`` edges ``j -> j + 1`` inside each chain."""
    _check(k)
    ids = spark.range(1, k * k + 1)
    return ids.where(F.col("id") % k != 0).select(
        F.col("id").alias("src"), (F.col("id") + 1).alias("dst")
    )


def chain_adjacency(spark: SparkSession, k: int) -> DataFrame:
    """The same graph as adjacency records with the uniform rank ``1/k^2``."""
    _check(k)
    ids = spark.range(1, k * k + 1)
    neighbors = F.when(F.col("id") % k == 0, F.array().cast("array<bigint>")).otherwise(
        F.array((F.col("id") + 1).cast("bigint"))
    )
    return ids.select(
        F.col("id").cast("bigint").alias("id"), neighbors.alias("neighbors"), F.lit(1.0 / (k * k)).alias("rank")
    )
