"""The original adjacency ranking job's arithmetic, quirks included.

Kept for reproducing old numbers, not for new work (``adjacency_rank_job`` is the sound
version). What it reproduces:

* ``N`` is fixed at 1,000,000 whatever the input holds;
* a record dangles when its numeric id is a multiple of 1,000, whatever its list says;
* the dangling mass goes through a 64-bit fixed-point counter: each record adds
  ``(long)(rank * Long.MAX_VALUE)`` (saturating at the long range, truncating toward zero),
  the long sum wraps around on overflow, and the mass is ``counter / Long.MAX_VALUE``;
* messages are not divided by out-degree: every listed neighbour receives the full rank;
* ids are compared as text, so ``01`` and ``1`` are different vertices, and neighbour
  ids are never parsed; messages to ids without a record are lost;
* every parsed record sends messages in the first iteration, duplicates included; one
  record per id survives it (here the greatest rank, then the greatest list, so the
  result is deterministic).

Lines are split on ``:`` with trailing empty fields dropped (as Java's ``split`` does); a
line without three fields, or whose rank or id does not parse as a number, is set aside
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.session import work_dir
from surfrank.sources import tables

FIXED_N = 1_000_000
DANGLING_MODULUS = 1000
ALPHA = 0.15
ITERATIONS = 10
LONG_MAX = 9223372036854775807
TWO_63 = 9.223372036854775807e18  # Long.MAX_VALUE as a double (2^63)


def _java_split(text, sep: str):
    """Split like Java's ``String.split``: trailing empty strings are removed."""
    parts = F.split(text, sep, -1)
    # Drop trailing empties: keep items up to the last non-empty one.
    last = F.array_max(
        F.transform(parts, lambda x, i: F.when(x != F.lit(""), i + 1).otherwise(F.lit(0)))
    )
    return F.slice(parts, 1, F.greatest(last, F.lit(0))), parts


def legacy_records(lines: DataFrame) -> DataFrame:
    """``id STRING, neighbors ARRAY<STRING> (null when empty), rank DOUBLE`` per parsable line."""
    fields, _ = _java_split(F.col("line"), ":")
    nb_text = F.get(fields, 1)
    nb, _ = _java_split(nb_text, ",")
    rank = F.trim(F.get(fields, 2)).try_cast("double")
    id_num = F.get(fields, 0).try_cast("bigint")
    return (
        lines.select(
            F.get(fields, 0).alias("id"),
            F.when(nb_text == F.lit(""), F.lit(None).cast("array<string>")).otherwise(nb).alias("neighbors"),
            rank.alias("rank"),
            id_num.alias("id_num"),
            F.size(fields).alias("nf"),
        )
        .where((F.col("nf") >= 3) & F.col("rank").isNotNull() & F.col("id_num").isNotNull())
        .select("id", "neighbors", "rank", "id_num")
    )


def _fixed_point(rank) -> F.Column:
    x = rank * F.lit(TWO_63)
    return (
        F.when(F.isnan(x), F.lit(0).cast("bigint"))
        .when(x >= F.lit(TWO_63), F.lit(LONG_MAX).cast("bigint"))
        .when(x <= F.lit(-TWO_63), F.lit(-LONG_MAX - 1).cast("bigint"))
        .otherwise(x.cast("bigint"))
    )


def _dangling_mass(records: DataFrame) -> DataFrame:
    """One-row ``mass``: the fixed-point counter over records whose id is a multiple of 1000."""
    counter = (
        records.where(F.col("id_num") % DANGLING_MODULUS == 0)
        .agg(F.coalesce(F.sum(_fixed_point(F.col("rank")).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("s"))
    )
    two64 = F.lit("18446744073709551616").cast("decimal(38,0)")
    two63 = F.lit("9223372036854775808").cast("decimal(38,0)")
    wrapped = F.pmod(F.col("s") + two63, two64) - two63
    return counter.select((wrapped.cast("double") / F.lit(TWO_63)).alias("mass"))


def legacy_step(records: DataFrame) -> DataFrame:
    msgs = records.where(F.col("neighbors").isNotNull()).select(
        F.explode("neighbors").alias("id"), F.col("rank").alias("m")
    )
    inflow = msgs.groupBy("id").agg(F.sum("m").alias("inflow"))
    kept = records.groupBy("id").agg(
        F.max(F.struct("rank", "neighbors")).alias("best"), F.max("id_num").alias("id_num")
    )
    mass = _dangling_mass(records)
    joined = kept.join(inflow, "id", "left").crossJoin(F.broadcast(mass))
    rank = F.lit(ALPHA * (1.0 / FIXED_N)) + F.lit(1 - ALPHA) * (
        F.col("mass") / F.lit(float(FIXED_N)) + F.coalesce(F.col("inflow"), F.lit(0.0))
    )
    return joined.select("id", F.col("best.neighbors").alias("neighbors"), rank.alias("rank"), "id_num")


def run_legacy(spark: SparkSession, lines: DataFrame, iterations: int = ITERATIONS, out: str | None = None) -> DataFrame:
    folder = out or work_dir(spark, "legacy-adjacency")
    records = legacy_records(lines)
    for t in range(1, iterations + 1):
        path = f"{folder}/iter={t}"
        legacy_step(records).write.mode("overwrite").parquet(path)
        records = spark.read.parquet(path)
    return records.select("id", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors"), "rank")


def legacy_adjacency_rank(spark: SparkSession, base: str) -> DataFrame:
    """``id STRING, neighbors ARRAY<STRING>, rank DOUBLE`` after ten legacy iterations."""
    return run_legacy(spark, tables.adjacency_lines(spark, base))
