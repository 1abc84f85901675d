"""Audits and restarts of ranking runs from their saved per-vertex checkpoints.

``rank_runs`` is the log of a run's iterations (``started`` / ``committed`` lines, commits
may be logged twice); ``rank_checkpoints`` holds per-vertex ranks saved after iterations,
with exact repeats from retried writes and partial rows for iterations never committed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators import graph as G
from surfrank.operators.ordering import running_totals
from surfrank.operators.rank import step_runs
from surfrank.plans.follow_graph import account_vertices, follow_edges, follow_rank_graph
from surfrank.session import materialize, path_exists, work_dir
from surfrank.sources import tables

log = logging.getLogger(__name__)


def checkpoint_rows(spark: SparkSession, base: str) -> DataFrame:
    """Checkpoint rows with retried writes collapsed (one row per run, iteration, vertex)."""
    return tables.rank_checkpoints(spark, base).dropDuplicates(["run_id", "iteration", "vertex_id"])


def committed_iterations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ``(run_id, iteration)`` with a committed log line."""
    return (
        tables.rank_runs(spark, base)
        .where(F.col("state") == "committed")
        .select("run_id", "iteration")
        .distinct()
    )


def last_committed(spark: SparkSession, base: str) -> DataFrame:
    """``(run_id, c)``: the highest committed iteration of each run that committed one."""
    return committed_iterations(spark, base).groupBy("run_id").agg(F.max("iteration").alias("c"))


def checkpoint_rank_delta(spark: SparkSession, base: str) -> DataFrame:
    """L1 and largest rank movement between consecutive saved iterations of each run."""
    rows = checkpoint_rows(spark, base)
    prev = rows.select(
        "run_id", (F.col("iteration") + 1).alias("iteration"), "vertex_id", F.col("rank").alias("prev")
    )
    diff = rows.join(prev, ["run_id", "iteration", "vertex_id"]).select(
        "run_id", "iteration", F.abs(F.col("rank") - F.col("prev")).alias("d")
    )
    return diff.groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.sum("d").alias("l1_change"),
        F.max("d").alias("max_change"),
    )


def dangling_mass(spark: SparkSession, base: str) -> DataFrame:
    """Rank held by accounts that follow nobody, per saved checkpoint (0.0 when none)."""
    rows = checkpoint_rows(spark, base)
    dangling = G.dangling_vertices(account_vertices(spark, base), follow_edges(spark, base))
    held = rows.join(dangling.select(F.col("id").alias("vertex_id")), "vertex_id", "left_semi")
    sums = held.groupBy("run_id", "iteration").agg(F.sum("rank").alias("dangling_mass"))
    keys = rows.select("run_id", "iteration").distinct()
    return keys.join(sums, ["run_id", "iteration"], "left").select(
        "run_id", "iteration", F.coalesce("dangling_mass", F.lit(0.0)).alias("dangling_mass")
    )


def total_mass(spark: SparkSession, base: str) -> DataFrame:
    """Vertex count, total rank and commit flag of every saved checkpoint."""
    per = checkpoint_rows(spark, base).groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).alias("vertices"), F.sum("rank").alias("total_mass")
    )
    committed = committed_iterations(spark, base).withColumn("committed", F.lit(True))
    return per.join(committed, ["run_id", "iteration"], "left").select(
        "run_id", "iteration", "vertices", "total_mass", F.coalesce("committed", F.lit(False)).alias("committed")
    )


def lookup_ranks(spark: SparkSession, base: str, ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Latest committed rank of the given vertex ids, per run.

    ``ids`` is a list or a DataFrame with a column ``vertex_id``; by default every account
    is looked up. Ids are matched with a semi-join, so an id listed twice gives one row.
    """
    if ids is None:
        wanted = account_vertices(spark, base).select(F.col("id").alias("vertex_id"))
    elif isinstance(ids, DataFrame):
        wanted = ids.select("vertex_id")
    else:
        wanted = spark.createDataFrame([(int(i),) for i in ids], "vertex_id BIGINT")
    last = last_committed(spark, base).withColumnRenamed("c", "iteration")
    at_c = tables.rank_checkpoints(spark, base).join(last, ["run_id", "iteration"], "left_semi")
    found = at_c.join(wanted, "vertex_id", "left_semi").dropDuplicates(["run_id", "vertex_id"])
    return found.select("run_id", "vertex_id", "iteration", "rank")


def _saved_ranks(spark: SparkSession, folder: str, at: dict[str, int]) -> DataFrame:
    """``run, id, rank`` of each run at the iteration given for it; only such folders are listed."""
    paths = [f"{folder}/run_id=*/iteration={i}" for i in sorted(set(at.values()))]
    saved = spark.read.schema("vertex_id BIGINT, rank DOUBLE, run_id STRING, iteration INT").option("basePath", folder).parquet(*paths)
    return saved.where(_iteration_of(at, "run_id") == F.col("iteration")).select(F.col("run_id").alias("run"), F.col("vertex_id").alias("id"), "rank")


def _iteration_of(at: dict[str, int], column: str) -> Column:
    return F.create_map(*(F.lit(x) for pair in at.items() for x in pair))[F.col(column)]


def checkpoint_restart(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Finish every run from its last committed checkpoint on the follow graph.

    For each run: ``T`` planned iterations, teleport ``alpha``, last commit ``c``. Ranks
    start from the run's checkpoint at ``c`` (accounts only, others 0) or uniformly when
    nothing was committed; ``T - c`` steps follow. All runs take their steps together, so the
    edges are read once per step whatever the number of runs. Every new iteration is saved under
    ``out/rank_checkpoints`` and only then logged ``committed`` under ``out/rank_runs``. A
    call with the same ``out`` reads that log and goes on from the last iteration it names.
    Log lines that name no run are ignored.
    """
    target = out or work_dir(spark, "restart")
    folder, empty = f"{target}/rank_checkpoints", "run_id STRING, vertex_id BIGINT, iteration INT, rank DOUBLE"
    resumed = {} if not path_exists(spark, f"{target}/rank_runs") else {
        r.run_id: r.c for r in spark.read.parquet(f"{target}/rank_runs").groupBy("run_id").agg(F.max("iteration").alias("c")).collect()
    }
    runs = (
        tables.rank_runs(spark, base)
        .where("run_id is not null")
        .groupBy("run_id")
        .agg(F.max("iterations_planned").alias("planned"), F.max("alpha").alias("alpha"))
        .join(last_committed(spark, base), "run_id", "left")
        .select("run_id", "planned", "alpha", F.coalesce("c", F.lit(0)).alias("c"))
        .collect()
    )
    resumed = {r.run_id: resumed[r.run_id] for r in runs if resumed.get(r.run_id, 0) > r.c}
    done = {r.run_id: r.c for r in runs} | resumed
    planned = {r.run_id: r.planned for r in runs}
    g = follow_rank_graph(spark, base, job="restart")
    if not runs or not g.n:
        g.release()
        return spark.createDataFrame([], empty)

    known = checkpoint_rows(spark, base).where("iteration > 0").where(_iteration_of(done, "run_id") == F.col("iteration"))
    known = known.where(~F.col("run_id").isin(list(resumed))).select(F.col("run_id").alias("run"), F.col("vertex_id").alias("id"), "rank")
    if resumed:
        known = known.union(_saved_ranks(spark, folder, resumed))
    uniform = F.when(_iteration_of(done, "run") == 0, F.lit(1.0 / g.n)).otherwise(0.0)
    places = g.vertices.select(F.explode(F.array(*map(F.lit, done))).alias("run"), "id")
    start = materialize(places.join(known, ["run", "id"], "left").select("run", "id", F.coalesce("rank", uniform).alias("rank")), "restart")

    alphas = spark.createDataFrame([(r.run_id, r.alpha) for r in runs], "run STRING, alpha DOUBLE")
    state = start
    while running := [r for r in runs if done[r.run_id] < r.planned]:
        at = {r.run_id: done[r.run_id] + 1 for r in running}
        ranks = step_runs(g, state.where(F.col("run").isin(list(at))), alphas)
        saved = ranks.select(F.col("id").alias("vertex_id"), "rank", F.col("run").alias("run_id"), _iteration_of(at, "run").alias("iteration"))
        saved.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "iteration").parquet(folder)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame(
            [(r.run_id, at[r.run_id], "committed", now, r.planned, r.alpha) for r in running],
            "run_id STRING, iteration INT, state STRING, logged_at TIMESTAMP, iterations_planned INT, alpha DOUBLE",
        ).coalesce(1).write.mode("append").parquet(f"{target}/rank_runs")
        log.info("committed iterations: %s", at)
        done |= at
        state = _saved_ranks(spark, folder, at)
    g.release()

    finished = {r.run_id: r.planned for r in runs if r.planned > r.c and r.run_id not in resumed}
    finished |= {k: done[k] for k in resumed}
    ranks = start.where(~F.col("run").isin(list(finished)))
    if finished:
        ranks = ranks.union(_saved_ranks(spark, folder, finished))
    return ranks.select(F.col("run").alias("run_id"), F.col("id").alias("vertex_id"), _iteration_of(planned, "run").alias("iteration"), "rank")


QUANTILES = (0.5, 0.9, 0.99)


def checkpoint_rank_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Distribution of ranks in every saved checkpoint, to spot runs whose mass collapsed.

    One row per ``(run_id, iteration)``: the vertex count, the median, 90th and 99th
    percentile and the maximum of the saved ranks, and ``top_share``, the largest rank as a
    share of the checkpoint's total (null if that is 0). Percentiles come from ``percentile_approx`` (a
    mergeable sketch per group, so a run with most of the rows is still aggregated map-side);
    with ``accuracy`` 10,000 the returned value's position is within 1/10,000 of the group
    size of the exact one.
    """
    rows = checkpoint_rows(spark, base)
    q = F.percentile_approx("rank", list(QUANTILES), accuracy)
    agg = rows.groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).alias("vertices"),
        q.alias("q"),
        F.max("rank").alias("max_rank"),
        F.sum("rank").alias("total"),
    )
    return agg.select(
        "run_id", "iteration", "vertices",
        F.col("q")[0].alias("p50_rank"), F.col("q")[1].alias("p90_rank"), F.col("q")[2].alias("p99_rank"),
        "max_rank", F.try_divide("max_rank", "total").alias("top_share"),
    )


def rank_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Rank and share of the rank mass at each percentile of every saved checkpoint.

    ``scaled_rank`` is the rank at the percentile times the number of vertices, so 1 is what
    every vertex would hold if all had the same; ``mass_share`` is the part of the checkpoint's
    ranks held up to there, null if they sum to 0. Both are exact: the ranks are put in order
    over range partitions, so a run with most of the rows is spread over many tasks.
    """
    group = ["run_id", "iteration"]
    ordered = running_totals(checkpoint_rows(spark, base), group, ["rank", "vertex_id"], "rank")
    wanted = F.explode(F.expr("filter(sequence(1, 100), p -> (p * group_rows + 99) div 100 = position)")).alias("percentile")
    return ordered.select(*group, wanted, "rank", "group_rows", "total", "group_total").select(
        *group, "percentile", (F.col("rank") * F.col("group_rows")).alias("scaled_rank"),
        F.try_divide("total", "group_total").alias("mass_share"),
    )
