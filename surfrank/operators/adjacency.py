"""Operators on adjacency records ``(id BIGINT, neighbors ARRAY<BIGINT>, rank DOUBLE)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surfrank.functions.adjacency_grammar import format_line
from surfrank.session import materialize


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).select("id", "neighbors", "rank")


def malformed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull())


def dedupe_records(records: DataFrame) -> DataFrame:
    """One record per id: the greatest rank, then the greatest neighbour list.

    Lists compare element by element and a prefix is smaller than a longer list, which is
    Spark's array ordering, so ``max(struct(rank, neighbors))`` decides. It is a partial
    aggregate: an id repeated many times is reduced on the map side before the shuffle.
    """
    best = records.groupBy("id").agg(F.max(F.struct("rank", "neighbors")).alias("best"))
    return best.select("id", F.col("best.neighbors").alias("neighbors"), F.col("best.rank").alias("rank"))


def to_edges(records: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per listed neighbour; repeats and self-loops are kept."""
    return records.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def apply_follows(records: DataFrame, decided: DataFrame) -> DataFrame:
    """Records after follows and unfollows, ``decided`` being one row ``src, dst, is_follow`` a pair.

    A follow adds an id to the list if it is missing, an unfollow removes all its copies. A
    vertex that follows but has no record gets one with a null rank. Only lists with changes are
    taken apart, into one row per id, so that long lists and many changes cost no more than their
    sum. All lists come out in ascending order.
    """
    touched = decided.select(F.col("src").alias("id")).distinct()
    listed = records.join(touched, "id", "left_semi").select("id", F.explode("neighbors").alias("dst"), F.lit(None).cast("boolean").alias("is_follow"))
    items = listed.union(decided.select("src", "dst", "is_follow")).groupBy("id", "dst").agg(
        (F.count("*") - F.count("is_follow")).cast("int").alias("copies"), F.max("is_follow").alias("is_follow")
    )
    kept = F.when(F.col("is_follow").isNull(), F.col("copies")).when(F.col("is_follow"), F.greatest("copies", F.lit(1))).otherwise(0)
    lists = items.groupBy("id").agg(F.flatten(F.collect_list(F.array_repeat("dst", kept))).alias("changed"))
    known = records.select("id", "neighbors", "rank", F.lit(True).alias("recorded"))
    both = known.join(lists, "id", "full").where("recorded or size(changed) > 0")
    return both.select("id", F.array_sort(F.coalesce("changed", "neighbors")).alias("neighbors"), "rank")


def to_lines(records: DataFrame) -> DataFrame:
    """``(id, line)`` in the ``id:n1,n2:rank`` grammar."""
    return records.select("id", format_line(F.col("id"), F.col("neighbors"), F.col("rank")).alias("line"))


def global_positions(df: DataFrame, key, name: str = "place", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order of ``key`` without a single-task sort.

    The rows are range-partitioned on ``key``; each partition numbers its own rows, and a
    table of partition sizes (one row per partition) turns those into global positions. The
    range assignment is written once, so every branch sees the same partitions.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n_parts, key).withColumn("_part", F.spark_partition_id()), "positions")
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(key))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns], (F.coalesce("_off", F.lit(0)) + F.col("_pos")).cast("bigint").alias(name)
    )


def order_by_id_text(records: DataFrame) -> DataFrame:
    """``(place, id)`` with ids ordered as plain decimal text, character by character."""
    keyed = records.select("id", F.col("id").cast("string").alias("_text"))
    return global_positions(keyed, F.col("_text")).select("place", "id")


def prior_max(df: DataFrame, order_col: str, value_col: str, name: str = "prior_max",
              partitions: int | None = None) -> DataFrame:
    """Add the greatest ``value_col`` among rows with a strictly smaller ``order_col``.

    Rows with equal ``order_col`` do not see each other. Computed as a distributed prefix
    scan: rows are range-partitioned on ``order_col`` (equal keys land in one partition),
    each partition takes a running maximum over earlier keys, and the maxima of all earlier
    partitions (one row per partition) are folded in. Null when no earlier row exists.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n_parts, F.col(order_col)).withColumn("_part", F.spark_partition_id()), "prior-max"
    )
    per_key = ranged.groupBy("_part", order_col).agg(F.max(value_col).alias("_kmax"))
    earlier = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    in_part = per_key.select("_part", order_col, F.max("_kmax").over(earlier).alias("_inpart"))
    part_max = ranged.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    before = part_max.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    return (
        ranged.join(in_part, ["_part", order_col])
        .join(F.broadcast(before), "_part")
        .select(*df.columns, F.greatest("_inpart", "_before").alias(name))
    )
