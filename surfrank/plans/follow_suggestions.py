"""Whom to follow next: accounts that are followed by those an account already follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surfrank.operators.events import action_rows
from surfrank.operators.overlaps import most_shared, numbered
from surfrank.operators.paths import ROWS_PER_SHARE
from surfrank.operators.triangles import simple_edges
from surfrank.plans.follow_graph import account_vertices, follow_pairs
from surfrank.session import Workspace
from surfrank.sources import tables


def suggest(edges: DataFrame, accounts: DataFrame, count: int = 10, rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """``account_id, place, suggested_id, via`` for up to ``count`` suggestions per account.

    ``edges`` are distinct ``src, dst`` pairs without self-follows, ``accounts`` has a column
    ``id``. ``via`` counts the followed ids that follow the suggested account. Accounts are
    numbered by id, so that each followed id can send its own follows on as a short list.
    """
    space = Workspace(edges.sparkSession, "suggest")
    numbers = space.save(numbered(accounts.select("id").distinct(), ["id"]), "numbers")
    number = lambda column, name: numbers.select(F.col("id").alias(column), F.col("number").alias(name))
    owners = edges.join(number("src", "owner"), "src").select("owner", F.col("dst").alias("key"))
    onward = edges.join(number("dst", "other"), "dst").groupBy(F.col("src").alias("key")).agg(F.collect_list("other").alias("others"))
    lists = space.save(onward, "lists")
    known = lists.join(number("key", "owner"), "key")
    best = most_shared(owners, lists, count, known=known, rows_per_share=rows_per_share)
    named = best.join(number("account_id", "owner"), "owner").join(number("suggested_id", "other"), "other")
    return named.select("account_id", "place", "suggested_id", F.col("common").alias("via"))


def follow_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Up to ten accounts for each account, those most often followed by the ones it follows."""
    edges = Workspace(spark, "suggestions").save(simple_edges(follow_pairs(spark, base)), "edges")
    return suggest(edges, account_vertices(spark, base))


def backtest(suggestions: DataFrame, new_follows: DataFrame, count: int = 10) -> DataFrame:
    """``place, suggested, followed, found``: how well suggestions foretold ``new_follows``.

    ``new_follows`` has distinct ``src, dst`` pairs. ``found`` is the share of them that was
    suggested at this or an earlier place, null without new follows.
    """
    new = new_follows.select(F.col("src").alias("account_id"), F.col("dst").alias("suggested_id"), F.lit(1).alias("new"))
    places = (
        suggestions.join(new, ["account_id", "suggested_id"], "left")
        .groupBy("place").agg(F.count(F.lit(1)).alias("suggested"), F.count("new").alias("followed"))
    )
    spark = suggestions.sparkSession
    every = spark.range(1, count + 1).select(F.col("id").cast("int").alias("place")).join(places, "place", "left").fillna(0)
    so_far = F.sum("followed").over(Window.orderBy("place"))  # one row per place
    total = new.agg(F.count(F.lit(1)).alias("total"))
    return every.crossJoin(total).select("place", "suggested", "followed", F.try_divide(so_far, "total").alias("found"))


def suggestion_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Suggestions from the follow table, held against the follows among later events."""
    edges = Workspace(spark, "backtest").save(simple_edges(follow_pairs(spark, base)), "edges")
    accounts = account_vertices(spark, base)
    later = simple_edges(action_rows(tables.follow_events(spark, base)).where("is_follow"))
    new = later.join(edges, ["src", "dst"], "left_anti").join(accounts.toDF("src"), "src", "left_semi").join(accounts.toDF("dst"), "dst", "left_semi")
    return backtest(suggest(edges, accounts), new)
