"""Accounts to review for abuse: suspicion that spreads from suspended accounts to their followers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators.graph import distinct_edges
from surfrank.operators.rank import prepare_graph, run_rank
from surfrank.plans.follow_graph import ALPHA, ITERATIONS, account_vertices
from surfrank.sources import tables


def suspicion_rank(spark: SparkSession, base: str) -> DataFrame:
    """``account_id, suspended, suspicion``: random walks from followee to follower that restart at suspended accounts.

    An account passes its suspicion on in equal parts to the accounts that follow it. What the
    walk holds at accounts without followers returns to the suspended ones too, so suspicion
    sums to 1, or is 0 everywhere if no account is suspended. Follows with an end that is not
    an account don't count.
    """
    status = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    accounts = tables.read_table(spark, base, "accounts", "account_id", "status").select(
        F.col("account_id").alias("id"), F.coalesce(status == "suspended", F.lit(False)).alias("suspended")
    )
    known = lambda end: account_vertices(spark, base).select(F.col("id").alias(end))
    follows = distinct_edges(tables.follows(spark, base)).join(known("src"), "src", "left_semi").join(known("dst"), "dst", "left_semi")
    seeds = accounts.where("suspended")
    count = seeds.count()
    restart = seeds.select("id", F.lit(1.0 / max(count, 1)).alias("share"))
    backwards = follows.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    g = prepare_graph(accounts.select("id"), backwards, unique_vertices=True, restart=restart, job="suspicion")
    ranks = run_rank(g, iterations=ITERATIONS, alpha=ALPHA, start=restart.withColumnRenamed("share", "rank")).ranks
    g.release()
    return accounts.join(ranks, "id").select(F.col("id").alias("account_id"), "suspended", F.col("rank").alias("suspicion"))
