"""Column-pruned readers for the Parquet tables the jobs consume.

Each reader selects only the columns a job needs, so the Parquet scan's ``ReadSchema`` stays
narrow and filters written after it reach the scan as ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def accounts(spark: SparkSession, base: str) -> DataFrame:
    """Vertex table of the follow graph: ``id``."""
    return read_table(spark, base, "accounts", "account_id").withColumnRenamed("account_id", "id")


def follows(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    cols = columns or ("follower_id", "followee_id")
    return read_table(spark, base, "follows", *cols)


def follow_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "follow_events")


def adjacency_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "adjacency_lines", "file", "line_no", "line")


def rank_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rank_runs")


def rank_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rank_checkpoints", "run_id", "iteration", "vertex_id", "rank")
