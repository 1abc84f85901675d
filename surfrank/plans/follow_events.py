"""The follow graph as it changes: events applied to edges, and ranks after the changes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.functions.rank_update import score
from surfrank.operators import events as E
from surfrank.operators.rank import pagerank
from surfrank.plans.follow_graph import ALPHA, ITERATIONS, account_vertices, follow_edges, follows_rank
from surfrank.session import work_dir
from surfrank.sources import tables

log = logging.getLogger(__name__)

DEFAULT_AS_OF = "2026-12-16 00:00:00"


def edges_after_events(spark: SparkSession, base: str) -> DataFrame:
    """Distinct follow pairs with every change event applied (``src, dst``)."""
    dec = E.decisions(E.clean_events(tables.follow_events(spark, base)))
    return E.apply_decisions(follow_edges(spark, base), dec)


def graph_as_of(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Follow pairs that held at ``as_of`` (UTC): follows up to then, changes up to then."""
    ts = F.to_timestamp(F.lit(f"{as_of}Z"))
    fol = tables.follows(spark, base, "follower_id", "followee_id", "followed_at")
    start = fol.where(F.col("followed_at").isNull() | (F.col("followed_at") <= ts)).select(
        F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")
    )
    ev = tables.follow_events(spark, base).where(F.col("event_time") <= ts)
    present = E.apply_decisions(start, E.decisions(E.clean_events(ev)))
    return present.select(F.col("src").alias("follower_id"), F.col("dst").alias("followee_id"))


def rank_after_events(spark: SparkSession, base: str) -> DataFrame:
    res = pagerank(
        account_vertices(spark, base), edges_after_events(spark, base),
        iterations=ITERATIONS, alpha=ALPHA, unique_vertices=True,
    )
    return res.ranks.select(F.col("id").alias("account_id"), "rank")


def rank_shift_after_events(spark: SparkSession, base: str) -> DataFrame:
    """Rank before and after the change events, and the shift of the rounded scores."""
    n = account_vertices(spark, base).count()
    before = follows_rank(spark, base).withColumnRenamed("rank", "rank_before")
    after = rank_after_events(spark, base).withColumnRenamed("rank", "rank_after")
    both = before.join(after, "account_id")
    return both.select(
        "account_id", "rank_before", "rank_after",
        (score(F.col("rank_after"), n) - score(F.col("rank_before"), n)).alias("shift"),
    )


def follows_clean_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load raw follows into a clean edge table, one row per pair; set invalid rows aside.

    Writes ``out/follow_edges`` (replaced on every run) and ``out/rejected`` (raw rows with
    ``reason``: ``unknown_follower``, ``unknown_followee`` or ``self_follow``) and logs the
    counts read, kept and rejected. The account membership of both ends comes from one
    join each against the account ids; the followee join is where the celebrity's rows
    meet, and AQE splits that skewed partition.
    """
    target = out or work_dir(spark, "clean-load")
    raw = tables.follows(spark, base, "follower_id", "followee_id", "followed_at", "ingested_at", "source")
    ids = account_vertices(spark, base)
    tagged = (
        raw.join(ids.select(F.col("id").alias("follower_id"), F.lit(True).alias("k1")), "follower_id", "left")
        .join(ids.select(F.col("id").alias("followee_id"), F.lit(True).alias("k2")), "followee_id", "left")
    )
    reason = (
        F.when(F.col("k1").isNull(), F.lit("unknown_follower"))
        .when(F.col("k2").isNull(), F.lit("unknown_followee"))
        .when(F.col("follower_id") == F.col("followee_id"), F.lit("self_follow"))
    )
    tagged = tagged.withColumn("reason", reason).drop("k1", "k2")
    tagged.write.mode("overwrite").parquet(f"{target}/tagged")
    staged = spark.read.parquet(f"{target}/tagged")
    staged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{target}/rejected")
    clean = (
        staged.where(F.col("reason").isNull())
        .groupBy("follower_id", "followee_id")
        .agg(
            F.min("followed_at").alias("first_followed_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.count(F.lit(1)).alias("raw_rows"),
        )
    )
    clean.write.mode("overwrite").parquet(f"{target}/follow_edges")
    counts = staged.agg(
        F.count(F.lit(1)).alias("read"), F.count(F.when(F.col("reason").isNull(), 1)).alias("kept")
    ).collect()[0]
    log.info("follows read %d, kept %d, rejected %d", counts["read"], counts["kept"], counts["read"] - counts["kept"])
    return spark.read.parquet(f"{target}/follow_edges")
