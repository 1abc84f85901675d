"""Adjacency text files: read with quarantine of malformed lines, write, and derive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators.adjacency import to_lines


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse every line of the text files under ``path``.

    Returns ``file, line, id, neighbors, rank, error``; ``error`` names the malformed ones.
    """
    raw = spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))
    return _parse_raw(raw)


def _parse_raw(raw: DataFrame) -> DataFrame:
    from surfrank.functions.adjacency_grammar import parse_columns

    cols = parse_columns(F.col("line"))
    return raw.select("file", "line", *[cols[c].alias(c) for c in ("id", "neighbors", "rank", "error")])


def write_adjacency_text(records: DataFrame, path: str) -> None:
    """Write ``id:n1,n2:rank`` lines into text files under ``path``, replacing it."""
    to_lines(records).select(F.col("line").alias("value")).write.mode("overwrite").text(path)
