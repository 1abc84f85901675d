"""Damped random-surfer ranking (PageRank) as a loop of DataFrame plans.

Semantics of one synchronous step, with ``alpha`` the teleport probability and ``N`` the
number of vertices::

    D         = sum of rank(u) over vertices u with no out-edge           (dangling mass)
    inflow(v) = sum of rank(u) * weight(u, v) over edges u -> v
    rank'(v)  = alpha / N + (1 - alpha) * (inflow(v) + D / N)

``weight(u, v)`` is ``m(u, v) / out(u)`` when messages are normalised and ``m(u, v)``
otherwise, where ``m`` is the multiplicity of the edge and ``out(u)`` counts every edge of
``u`` -- also edges to ids that are not vertices. Rank sent to such ids is lost. With restart
shares, ``share(v)`` takes the place of both ``1 / N``: walks begin anew at chosen vertices.

Physical design (see ``explain`` of one step):

* The weighted edges are built once, hash-partitioned by ``src`` and persisted; they are
  never shuffled again. Each step shuffles only the rank vector (``N`` rows) and the
  contributions after partial aggregation by ``dst`` (so a celebrity with a tenth of all
  in-edges costs one row per map task, not a tenth of the edges).
* ``D`` is a one-row aggregate joined in with a broadcast; it never visits the driver.
* After every step the ranks are written as a Parquet table under the session's reliable
  checkpoint folder and read back. That cuts the lineage (the plan does not grow with the
  iteration count), gives AQE exact sizes, and lets a lost executor recompute nothing older
  than one step.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from surfrank.session import delete_path, path_exists, shuffle_partitions, work_dir


@dataclass
class RankGraph:
    """A graph prepared for ranking: vertex flags and persisted weighted edges."""

    spark: SparkSession
    vertices: DataFrame  # id BIGINT, dangling BOOLEAN, with restart shares also share DOUBLE
    edges: DataFrame  # src BIGINT, dst BIGINT, weight DOUBLE; hash-partitioned by src
    n: int
    folder: str
    edges_view: str = ""
    restarts: bool = False

    def release(self) -> None:
        """Drop the cached edges, their view and the vertex table once the final ranks are written."""
        self.edges.unpersist()
        delete_path(self.spark, f"{self.folder}/vertices")
        if self.edges_view:
            self.spark.catalog.dropTempView(self.edges_view)


@dataclass
class IterationStats:
    iteration: int
    dangling_mass: float
    total_mass: float
    l1_change: float
    max_change: float = 0.0


@dataclass
class RankResult:
    ranks: DataFrame  # id BIGINT, rank DOUBLE
    iterations: int
    trace: list[IterationStats] = field(default_factory=list)
    n: int = 0


def prepare_graph(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    normalize: bool = True,
    unique_vertices: bool = False,
    simple: bool = False,
    restart: DataFrame | None = None,
    job: str = "rank",
) -> RankGraph:
    """Build the static part of a ranking run.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` and is taken as a
    multiset, or with ``simple`` as a set (repeated pairs count once). Edges whose ``src`` is not a vertex carry no
    rank and drop out in the first join of each step; edges to unknown ids keep counting
    toward ``out(src)`` and their contributions are discarded when the inflow meets the
    vertices. ``restart`` has one row ``id, share`` for each vertex at which walks begin anew;
    without it they begin at all vertices alike.
    """
    spark = vertices.sparkSession
    parts = shuffle_partitions(spark)
    folder = work_dir(spark, job)

    v = vertices.select(F.col("id").cast("bigint").alias("id")).where(F.col("id").isNotNull())
    if not unique_vertices:
        v = v.distinct()

    # Repeated pairs are counted before the edges are dealt by src, at first within each task.
    # So a source with a great share of the rows fills no task unless its pairs differ.
    pairs = edges.select(
        F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    mult = pairs.withColumn("m", F.lit(1).cast("bigint") if simple else F.col("m")).repartition(parts, "src")
    out = mult.groupBy("src").agg(F.sum("m").alias("out_degree"))
    weight = (F.col("m") / F.col("out_degree")) if normalize else F.col("m").cast("double")
    weighted = (
        mult.join(out, "src")
        .select("src", "dst", weight.cast("double").alias("weight"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    weighted.count()

    senders = weighted.select(F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    flags = v.join(senders, "id", "left").select("id", F.col("has_out").isNull().alias("dangling"))
    if restart is not None:
        flags = flags.join(restart.select("id", "share"), "id", "left").fillna(0.0, ["share"])
    flags_path = f"{folder}/vertices"
    flags.write.mode("overwrite").parquet(flags_path)
    vflags = spark.read.parquet(flags_path)
    n = vflags.count()
    edges_view = f"surfrank_edges_{uuid.uuid4().hex[:12]}"
    weighted.createOrReplaceTempView(edges_view)
    return RankGraph(spark, vflags, weighted, n, folder, edges_view, restart is not None)


STATE_SCHEMA = "id BIGINT, dangling BOOLEAN, rank DOUBLE{share}, mass_in DOUBLE, change DOUBLE"

STEP_SQL = """
WITH st AS (SELECT id, dangling, rank{share} FROM {state}),
mass AS (SELECT COALESCE(SUM(rank), 0.0D) AS mass_in FROM st WHERE dangling),
msgs AS (
  SELECT e.dst AS id, s.rank * e.weight AS c, CAST(NULL AS INT) AS d, CAST(NULL AS DOUBLE) AS prev{no_share}
  FROM {edges} e JOIN st s ON e.src = s.id
  UNION ALL
  SELECT id, 0.0D AS c, CAST(dangling AS INT) AS d, rank AS prev{share} FROM st
),
summed AS (
  SELECT id, SUM(c) AS inflow, MAX(d) AS d, MAX(prev) AS prev{max_share} FROM msgs GROUP BY id HAVING MAX(d) IS NOT NULL
),
stepped AS (
  SELECT /*+ BROADCAST(mass) */ id, d = 1 AS dangling,
         {teleport} + (1.0D - {alpha}) * (inflow + {spread}) AS rank{share}, mass_in, prev
  FROM summed CROSS JOIN mass
)
SELECT id, dangling, rank{share}, mass_in, ABS(rank - prev) AS change FROM stepped
"""

#: What a step takes from each vertex: the same part of everything, or its restart share.
UNIFORM = {"share": "", "no_share": "", "max_share": "", "teleport": "{alpha} / {n}", "spread": "mass_in / {n}"}
RESTARTS = {
    "share": ", share", "no_share": ", CAST(NULL AS DOUBLE) AS share", "max_share": ", MAX(share) AS share",
    "teleport": "{alpha} * share", "spread": "mass_in * share",
}


def _dlit(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def _step_plan(g: RankGraph, state: DataFrame, alpha: float, view: str | None = None) -> DataFrame:
    """One synchronous step from ``state(id, dangling, rank)``; returns the new state.

    Contributions along edges and one carrier row per vertex are unioned and summed in a
    single aggregation keyed by vertex id, so the step has one shuffle of ``N`` + (partially
    aggregated) contribution rows and no extra join to bring the vertex rows back; groups
    without a carrier row are ids that are not vertices and their rank is dropped. ``D`` is
    a one-row aggregate joined with a broadcast hint. The result also carries ``mass_in``
    (the dangling mass that entered the step) and ``change`` (|rank' - rank|) so that traces
    and stopping rules need no extra join.

    The step is one SQL statement over two session-scoped views, which Spark analyses in
    one pass; the loop pays that cost once per step, independent of the data size.
    """
    spark = g.spark
    state_view = view or f"surfrank_state_{uuid.uuid4().hex[:12]}"
    state.createOrReplaceTempView(state_view)
    numbers = {"alpha": _dlit(alpha), "n": _dlit(g.n)}
    parts = {k: v.format(**numbers) for k, v in (RESTARTS if g.restarts else UNIFORM).items()}
    return spark.sql(STEP_SQL.format(state=state_view, edges=g.edges_view, **numbers, **parts))


def initial_state(g: RankGraph, start: DataFrame | None = None) -> DataFrame:
    """Uniform ``1/N`` start, or the given ``(id, rank)`` with 0 for vertices it lacks."""
    share = ["share"] if g.restarts else []
    if start is None:
        return g.vertices.select("id", "dangling", F.lit(1.0 / g.n).alias("rank"), *share)
    s = start.select(F.col("id").cast("bigint").alias("id"), F.col("rank").cast("double").alias("rank"))
    return g.vertices.join(s, "id", "left").select(
        "id", "dangling", F.coalesce("rank", F.lit(0.0)).alias("rank"), *share
    )


def _materialize(spark: SparkSession, df: DataFrame, path: str, schema: str | None = None) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def run_rank(
    g: RankGraph,
    *,
    iterations: int = 10,
    alpha: float = 0.15,
    start: DataFrame | None = None,
    trace: bool = False,
    tol: float | None = None,
    stop: Callable[[IterationStats, DataFrame], bool] | None = None,
    on_iteration: Callable[[int, DataFrame], None] | None = None,
    log: str | None = None,
) -> RankResult:
    """Run up to ``iterations`` steps; ``tol`` stops once the L1 change falls below it.

    ``stop`` is a custom stopping rule given the step's statistics and ranks. ``on_iteration``
    receives each materialised state (for example to save it as a checkpoint of a run).
    A step's statistics are observed while its ranks are written, so they cost no job of their
    own. Of the written states only the last one is kept. Without iterations the result holds
    the start ranks.

    ``log`` names the folder of the states. A call with the folder of a run that was stopped
    goes on from its last finished step, which gives the same ranks.
    """
    spark = g.spark
    folder = log or f"{g.folder}/run-{uuid.uuid4().hex[:8]}"
    if g.n == 0:
        return RankResult(spark.createDataFrame([], "id BIGINT, rank DOUBLE"), 0, [], 0)
    schema = STATE_SCHEMA.format(share=", share DOUBLE" if g.restarts else "")
    stats: list[IterationStats] = []
    done = next((t for t in range(iterations if log else 0, 0, -1) if path_exists(spark, f"{folder}/iter={t}/_SUCCESS")), 0)
    found = done
    if done:
        state = spark.read.schema(schema).parquet(f"{folder}/iter={done}")
    else:
        state = _materialize(spark, initial_state(g, start), f"{folder}/iter=0")
    need_stats = trace or tol is not None or stop is not None
    for t in range(done + 1, iterations + 1):
        path = f"{folder}/iter={t}"
        view = f"surfrank_state_{uuid.uuid4().hex[:12]}"
        plan = _step_plan(g, state, alpha, view)
        if need_stats:
            seen = Observation()
            plan = plan.observe(seen, F.max("mass_in").alias("d"), F.sum("rank").alias("total"), F.sum("change").alias("l1"), F.max("change").alias("most"))
        state = _materialize(spark, plan, path, schema)
        spark.catalog.dropTempView(view)
        done = t
        if t - 1 > found or not found:
            delete_path(spark, f"{folder}/iter={t - 1}")
        if on_iteration is not None:
            on_iteration(t, state)
        if need_stats:
            row = seen.get
            st = IterationStats(t, float(row["d"]), float(row["total"]), float(row["l1"]), float(row["most"]))
            stats.append(st)
            if tol is not None and st.l1_change < tol:
                break
            if stop is not None and stop(st, state):
                break
    return RankResult(state.select("id", "rank"), done, stats, g.n)


def step_runs(g: RankGraph, states: DataFrame, alphas: DataFrame) -> DataFrame:
    """One step of several runs at once, which reads the edges once for all of them.

    ``states`` has a row ``run, id, rank`` for every vertex of every run, ``alphas`` one row
    ``run, alpha`` for each run; the result is like ``states``. Walks begin anew at all
    vertices alike. Only the dangling mass, a row for each run, is broadcast.
    """
    at = states.join(g.vertices.select("id", "dangling"), "id")
    lost = at.groupBy("run").agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("mass")).join(alphas, "run")
    sent = at.join(g.edges, F.col("id") == F.col("src")).select("run", F.col("dst").alias("id"), (F.col("rank") * F.col("weight")).alias("part"), F.lit(False).alias("vertex"))
    own = states.select("run", "id", F.lit(0.0).alias("part"), F.lit(True).alias("vertex"))
    inflow = sent.union(own).groupBy("run", "id").agg(F.sum("part").alias("inflow"), F.max("vertex").alias("vertex")).where("vertex")
    rank = F.col("alpha") / g.n + (1 - F.col("alpha")) * (F.col("inflow") + F.col("mass") / g.n)
    return inflow.join(F.broadcast(lost), "run").select("run", "id", rank.alias("rank"))


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    iterations: int = 10,
    alpha: float = 0.15,
    normalize: bool = True,
    start: DataFrame | None = None,
    unique_vertices: bool = False,
    simple: bool = False,
    trace: bool = False,
    tol: float | None = None,
) -> RankResult:
    """Rank ``vertices`` over ``edges``: build the graph once, then run the step loop."""
    g = prepare_graph(vertices, edges, normalize=normalize, unique_vertices=unique_vertices, simple=simple)
    res = run_rank(g, iterations=iterations, alpha=alpha, start=start, trace=trace, tol=tol)
    g.release()
    return res


def rank_step(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    alpha: float = 0.15,
    normalize: bool = True,
    start: DataFrame | None = None,
) -> DataFrame:
    """A single step from uniform (or given) ranks."""
    return pagerank(
        vertices, edges, iterations=1, alpha=alpha, normalize=normalize, start=start
    ).ranks


def trace_frame(spark: SparkSession, stats: list[IterationStats]) -> DataFrame:
    """The per-iteration statistics as a small DataFrame (one row per iteration)."""
    rows = [(s.iteration, s.dangling_mass, s.total_mass) for s in stats]
    return spark.createDataFrame(
        rows, "iteration INT, dangling_mass DOUBLE, total_mass DOUBLE"
    )
