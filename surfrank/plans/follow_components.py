"""Connected parts of the follow graph and the rank they hold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators.components import connected_components
from surfrank.plans.follow_graph import account_vertices, follow_edges, follows_rank
from surfrank.session import work_dir

log = logging.getLogger(__name__)


def follow_graph_components(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """``component_id, accounts, rank_mass, is_main`` for each weakly connected component.

    Follows link accounts in either direction; a follow with an end that is not an account
    links nothing, and an account without links is its own component. The main component has
    the most accounts, then the smallest id. The component of every account is written to
    ``out/members``, and the share of rank outside the main component is logged.
    """
    target = out or work_dir(spark, "follow-components")
    accounts = account_vertices(spark, base)
    known = lambda end: accounts.select(F.col("id").alias(end))
    edges = follow_edges(spark, base).join(known("src"), "src", "left_semi").join(known("dst"), "dst", "left_semi")
    found = connected_components(spark, edges.select("src", "dst"))
    members = accounts.join(found, "id", "left").select(F.col("id").alias("account_id"), F.coalesce("component", "id").alias("component_id"))
    members.write.mode("overwrite").parquet(f"{target}/members")
    ranked = spark.read.parquet(f"{target}/members").join(follows_rank(spark, base), "account_id")
    sums = ranked.groupBy("component_id").agg(F.count("*").alias("accounts"), F.sum("rank").alias("rank_mass"))
    sums.write.mode("overwrite").parquet(f"{target}/components")
    parts = spark.read.parquet(f"{target}/components")
    main, total = parts.agg(F.max(F.struct("accounts", (-F.col("component_id")).alias("id"), "rank_mass")), F.sum("rank_mass")).first()
    if main is not None:
        log.info("share of rank outside the main component: %.6f", 1 - main.rank_mass / total)
    return parts.withColumn("is_main", F.col("component_id") == F.lit(None if main is None else -main.id))
