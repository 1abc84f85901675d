"""Rank text ``(id,rank)``: one line per vertex, as the original ranking job printed it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.functions.adjacency_grammar import double_text


def rank_lines(ranks: DataFrame) -> DataFrame:
    """``(id, line)`` with ``line = '(' + id + ',' + rank + ')'``; the rank text round-trips."""
    line = F.concat(F.lit("("), F.col("id").cast("string"), F.lit(","), double_text(F.col("rank")), F.lit(")"))
    return ranks.select("id", line.alias("line"))


def write_rank_text(ranks: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the lines to ``path`` (replacing it); ``single_file`` asks for exactly one file.

    A single file needs a single writer, so only the final write runs as one task: the
    ranks are computed in parallel and shuffled into one partition (``repartition(1)``,
    not ``coalesce(1)``, which would also serialise the upstream plan).
    """
    lines = rank_lines(ranks).select(F.col("line").alias("value"))
    if single_file:
        lines = lines.repartition(1)
    lines.write.mode("overwrite").text(path)


def read_rank_text(spark, path: str) -> DataFrame:
    """Read ``(id,rank)`` lines back into ``(id BIGINT, rank DOUBLE)``."""
    raw = spark.read.text(path)
    m = F.regexp_extract(F.col("value"), r"^\(([0-9]+),([^)]*)\)$", 1)
    r = F.regexp_extract(F.col("value"), r"^\(([0-9]+),([^)]*)\)$", 2)
    return raw.select(m.cast("bigint").alias("id"), r.cast("double").alias("rank"))
