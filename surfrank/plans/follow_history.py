"""The periods in which each pair's follow held, kept in tables that later events extend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surfrank.operators.events import action_rows
from surfrank.session import work_dir
from surfrank.sources import tables
from surfrank.streaming.merged_table import MergedTable

PAIR = ["src", "dst"]


def _deciding(changes: DataFrame) -> DataFrame:
    """One change per pair and instant: the greatest event id, then a follow."""
    last = F.max(F.struct("event_id", "is_follow")).alias("last")
    return changes.groupBy(*PAIR, "at", "is_start").agg(last).select(*PAIR, "at", "is_start", "last.*")


def _newest(periods: DataFrame) -> DataFrame:
    """The periods of each pair as last worked out."""
    newest = F.rank().over(Window.partitionBy(*PAIR).orderBy(F.desc("version")))
    return periods.withColumn("_age", newest).where("_age = 1").drop("_age")


def periods_held(changes: DataFrame) -> DataFrame:
    """``src, dst, valid_from, valid_to`` from changes with one row per pair and instant.

    A start row (``is_start``) says that the pair held from ``at`` on, or ever since if that is
    null. It counts only if no event comes before it or at the same time.
    """
    pair = Window.partitionBy(*PAIR)
    in_order = changes.withColumn("_place", F.row_number().over(pair.orderBy("at", "is_start"))).where("not is_start or _place = 1")
    before = F.lag("is_follow", 1, False).over(pair.orderBy("at"))
    switches = in_order.withColumn("_before", before).where("is_follow != _before")
    until = F.lead("at").over(pair.orderBy("at"))
    return switches.withColumn("valid_to", until).where("is_follow").select(*PAIR, F.col("at").alias("valid_from"), "valid_to")


class FollowHistory:
    """A history of follows in a folder, extended batch by batch.

    Periods alone can't take in late events: an unfollow of a pair that did not hold leaves no
    trace in them, yet it ends a follow that turns up later for an earlier time. So the changes
    are kept beside the periods, and a batch works out anew only the pairs that it names. A batch
    that was stopped is added again under its number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.changes = MergedTable(spark, f"{path}/changes", _deciding)
        self.periods = MergedTable(spark, f"{path}/periods", _newest)
        self.spark = spark

    def start(self, follows: DataFrame) -> None:
        """Begin with follow rows (``follower_id, followee_id, followed_at``) as batch 0."""
        first = F.min(F.struct("followed_at")).alias("first")  # nulls come first within a struct
        since = follows.groupBy(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")).agg(first)
        self._add(since.select(*PAIR, F.col("first.followed_at").alias("at"), F.lit(True).alias("is_start"), F.lit(None).cast("long").alias("event_id"), F.lit(True).alias("is_follow")), 0)

    def extend(self, events: DataFrame, batch: int) -> None:
        """Add follow and unfollow events, numbered from 1, in any order of their times."""
        rows = action_rows(events)
        self._add(rows.select(*PAIR, F.col("event_time").alias("at"), F.lit(False).alias("is_start"), "event_id", "is_follow"), batch)

    def _add(self, rows: DataFrame, batch: int) -> None:
        self.changes.add(rows, batch)
        named = self.spark.read.parquet(f"{self.changes.path}/batch-{batch}").select(*PAIR).distinct()
        known = self.spark.read.parquet(*self.changes.parts()).join(named, PAIR, "left_semi")
        held = periods_held(_deciding(known)).withColumn("holds", F.lit(True))
        # A named pair without periods leaves a row that says so.
        self.periods.add(named.join(held, PAIR, "left").withColumn("version", F.lit(batch)), batch)

    def read(self) -> DataFrame:
        """``follower_id, followee_id, valid_from, valid_to``, one row per unbroken period."""
        held = self.periods.read().where("holds")
        return held.select(F.col("src").alias("follower_id"), F.col("dst").alias("followee_id"), "valid_from", "valid_to")


def follow_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Periods in which each pair held, from the follow table and all change events."""
    history = FollowHistory(spark, out or work_dir(spark, "follow-history"))
    history.start(tables.follows(spark, base, "follower_id", "followee_id", "followed_at"))
    history.extend(tables.follow_events(spark, base), 1)
    return history.read()
