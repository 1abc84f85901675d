"""Accounts for a campaign, each adding the most followers that those before it don't reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators.triangles import simple_edges
from surfrank.plans.follow_graph import account_vertices, follow_pairs
from surfrank.session import Workspace

#: Accounts compared at a time; also the most that a row of the compared sets can hold.
POOL = 1000


def widest_cover(spark: SparkSession, members: DataFrame, count: int = 50, pool: int = POOL) -> DataFrame:
    """``place, id, added, reached``: sets chosen one by one for the members they add.

    ``members`` has distinct rows ``id, member``. Ties go to the smaller id; the choice ends after
    ``count`` sets or when none adds a member. What a set adds can only shrink, so the sets with
    the most members not reached yet form a pool, and choices are made within it while its best
    beats what the first set outside could add. Then the next pool is drawn. Within a pool,
    members that belong to the same sets are counted as one row, which keeps the rounds small.
    The result is exact for any size of the pool.
    """
    space = Workspace(spark, "cover")
    members = space.save(members.select("id", "member"), "members")
    chosen: list[tuple[int, int, int, int]] = []
    reached, draws = 0, 0
    while len(chosen) < count:
        taken = [row[1] for row in chosen]
        left = members
        if taken:
            left = members.join(members.where(F.col("id").isin(taken)).select("member").distinct(), "member", "left_anti")
        sizes = left.groupBy("id").agg(F.count(F.lit(1)).alias("size"))
        best = sizes.orderBy(F.desc("size"), "id").limit(pool + 1).collect()
        if not best:
            break
        outside = (-best[pool]["size"], best[pool]["id"]) if len(best) > pool else (0, 0)
        listed = spark.createDataFrame([(row["id"],) for row in best[:pool]], "id long")
        alike = left.join(F.broadcast(listed), "id").groupBy("member").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        groups = space.save(alike.groupBy("ids").agg(F.count(F.lit(1)).alias("n")), f"pool{draws}")
        draws += 1
        drawn: list[int] = []
        while len(chosen) < count:
            open_groups = groups.where(~F.arrays_overlap("ids", F.array(*map(F.lit, drawn)).cast("array<bigint>"))) if drawn else groups
            gains = open_groups.select(F.explode("ids").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("added"))
            top = gains.orderBy(F.desc("added"), "id").first()
            if top is None or (-top["added"], top["id"]) > outside:
                break
            reached += top["added"]
            drawn.append(top["id"])
            chosen.append((len(chosen) + 1, top["id"], top["added"], reached))
    return spark.createDataFrame(chosen, "place int, id long, added long, reached long")


def campaign_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Up to 50 accounts whose followers together are the most, chosen one after another."""
    followers = simple_edges(follow_pairs(spark, base)).select(F.col("dst").alias("id"), F.col("src").alias("member"))
    known = followers.join(account_vertices(spark, base), "id", "left_semi")
    return widest_cover(spark, known).withColumnRenamed("id", "account_id")
