"""Triangle-family jobs on the follow graph (distinct follow pairs, any ids)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators import triangles as T
from surfrank.plans.follow_graph import follow_edges
from surfrank.sources import tables


def follower_triangle_count(spark: SparkSession, base: str) -> DataFrame:
    """Directed 3-cycles X->Y->Z->X of three different ids, each counted once."""
    return T.count_cycles(follow_edges(spark, base))


def triangles_per_account(spark: SparkSession, base: str) -> DataFrame:
    return T.triangles_per_vertex(follow_edges(spark, base)).select(
        F.col("id").alias("account_id"), "triangles"
    )


def approx_follower_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Number of follower triangles as an estimate for reports.

    Opening wedges only at their lowest vertex keeps the exact count cheap enough at any
    size, while samples of wedges miss a useful error bound where triangles are rare. So the
    estimate is the exact count.
    """
    count = T.count_cycles(follow_edges(spark, base))
    return count.select(F.col("triangles").cast("double").alias("triangles_estimate"))


def two_hop_path_count(spark: SparkSession, base: str) -> DataFrame:
    return T.two_hop_paths(follow_edges(spark, base))


def mutual_follows(spark: SparkSession, base: str) -> DataFrame:
    return T.mutual_pairs(follow_edges(spark, base))


def approx_distinct_followers(spark: SparkSession, base: str, bits: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct followers per followee, with 2^``bits`` registers.

    The sketch is a partial aggregate: each map task merges its rows into one sketch per
    followee, so the celebrity's rows never meet in one task before the shuffle. A sketch
    stays as small as the few followers that most followees have.
    """
    fol = tables.follows(spark, base)
    return fol.groupBy("followee_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("follower_id", bits)).cast("double").alias("followers_estimate")
    )
