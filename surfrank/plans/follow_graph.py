"""Jobs over the follow graph: accounts are vertices, distinct follow pairs are edges.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the Parquet tables
``accounts`` and ``follows``; the general operators live in ``surfrank.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surfrank.functions.rank_update import score
from surfrank.operators import graph as G
from surfrank.operators.rank import (
    IterationStats,
    pagerank,
    prepare_graph,
    run_rank,
    trace_frame,
)
from surfrank.operators.paths import best_of_each
from surfrank.session import Workspace
from surfrank.sources import tables
from surfrank.sources.rank_text import rank_lines, write_rank_text

ALPHA = 0.15
ITERATIONS = 10


def follow_edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ``(src, dst)`` follow pairs; repeats and re-follows once, self-follows kept."""
    return G.distinct_edges(tables.follows(spark, base))


def follow_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Follow rows as ``(src, dst)`` with repeats, for jobs that de-duplicate themselves."""
    return tables.follows(spark, base).select(
        F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")
    )


def follow_rank_graph(spark: SparkSession, base: str, **kw):
    """The follow graph prepared for ranking: accounts, distinct pairs folded in one shuffle."""
    return prepare_graph(
        account_vertices(spark, base), follow_pairs(spark, base), unique_vertices=True, simple=True, **kw
    )


def account_vertices(spark: SparkSession, base: str) -> DataFrame:
    return tables.accounts(spark, base)


def _ranks(spark: SparkSession, base: str, **kw) -> DataFrame:
    normalize = kw.pop("normalize", True)
    g = follow_rank_graph(spark, base, normalize=normalize)
    res = run_rank(g, **kw)
    g.release()
    return res.ranks.select(F.col("id").alias("account_id"), "rank")


def follows_rank(spark: SparkSession, base: str) -> DataFrame:
    """Ten damped steps (teleport 0.15) from a uniform start; one row per account."""
    return _ranks(spark, base, iterations=ITERATIONS, alpha=ALPHA)


def rank_unnormalized(spark: SparkSession, base: str) -> DataFrame:
    """As ``follows_rank`` but every follow edge carries the follower's full rank."""
    return _ranks(spark, base, iterations=ITERATIONS, alpha=ALPHA, normalize=False)


def rank_undamped(spark: SparkSession, base: str) -> DataFrame:
    """As ``follows_rank`` with no teleport term (alpha = 0)."""
    return _ranks(spark, base, iterations=ITERATIONS, alpha=0.0)


def rank_step(spark: SparkSession, base: str) -> DataFrame:
    """One damped step from uniform ranks."""
    return _ranks(spark, base, iterations=1, alpha=ALPHA)


def uniform_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Every account at ``1/N``; N is counted with one distributed count."""
    acc = account_vertices(spark, base)
    n = acc.count()
    return acc.select(F.col("id").alias("account_id"), F.lit(1.0 / n if n else 0.0).alias("rank"))


def rank_to_tolerance(
    spark: SparkSession, base: str, tol: float = 1e-6, max_iterations: int = 100
) -> DataFrame:
    """Iterate until the L1 change of a step is below ``tol`` (or ``max_iterations``)."""
    g = follow_rank_graph(spark, base)
    res = run_rank(g, iterations=max_iterations, alpha=ALPHA, tol=tol)
    g.release()
    return res.ranks.select(
        F.col("id").alias("account_id"), "rank", F.lit(res.iterations).cast("int").alias("iterations")
    )


def rank_trace(spark: SparkSession, base: str) -> DataFrame:
    """Per iteration: the dangling mass entering it and the total rank after it."""
    g = follow_rank_graph(spark, base)
    res = run_rank(g, iterations=ITERATIONS, alpha=ALPHA, trace=True)
    g.release()
    return trace_frame(spark, res.trace)


def rank_contributors(spark: SparkSession, base: str, count: int = 10) -> DataFrame:
    """The followers that passed each account most of its rank in the last of ten steps.

    ``account_id, place, follower_id, contribution`` with the contribution as a score: the rank
    that came along the follow, times the number of accounts. Each task keeps the best
    followers of an account before they are brought together, so a hot account is no burden.
    """
    g = follow_rank_graph(spark, base)
    before = run_rank(g, iterations=ITERATIONS - 1, alpha=ALPHA).ranks
    passed = g.edges.join(before, F.col("src") == F.col("id")).join(account_vertices(spark, base).select(F.col("id").alias("dst")), "dst", "left_semi")
    rows = passed.select(
        F.col("dst").alias("account_id"), F.col("src").alias("follower_id"),
        score((1 - ALPHA) * F.col("rank") * F.col("weight"), g.n).alias("contribution"),
    )
    best = best_of_each(rows, "account_id", [F.desc("contribution"), F.asc("follower_id")], count)
    result = Workspace(spark, "contributors").save(best.select("account_id", "place", "follower_id", "contribution"), "best")
    g.release()
    return result


def top_ranked_accounts(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the highest ``round(rank * N, 6)``; ties by account id.

    The top-k is a distributed ``TakeOrderedAndProject``; only ``k`` rows are numbered.
    """
    g = follow_rank_graph(spark, base)
    ranks = run_rank(g, iterations=ITERATIONS, alpha=ALPHA).ranks.withColumnRenamed("id", "account_id")
    g.release()
    n = g.n
    top = (
        ranks.select("account_id", score(F.col("rank"), n).alias("score"))
        .orderBy(F.col("score").desc(), F.col("account_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("score").desc(), F.col("account_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("place"), "account_id", "score")


def approx_rank(
    spark: SparkSession,
    base: str,
    iterations: int = ITERATIONS,
    l1_budget: float = 0.04,
    top_k: int = 10,
    top_rel: float = 0.08,
) -> DataFrame:
    """Ranks of ``follows_rank`` computed with as few steps as a certified bound allows.

    The step map contracts L1 distances by ``1 - alpha``, so after step ``t`` with change
    ``d_t`` the remaining movement up to step ``iterations`` is at most
    ``d_t * sum_{j=1}^{iterations-t} (1-alpha)^j``. The loop stops as soon as that bound is
    within ``l1_budget`` and, relative to the ``top_k``-th largest rank, within ``top_rel``;
    a distributed top-k is taken only when the first test passes.
    """
    g = follow_rank_graph(spark, base)
    q = 1.0 - ALPHA

    def certified(st: IterationStats, state: DataFrame) -> bool:
        left = iterations - st.iteration
        bound = st.l1_change * sum(q**j for j in range(1, left + 1))
        if bound > l1_budget:
            return False
        kth = [r["rank"] for r in state.select("rank").orderBy(F.col("rank").desc()).limit(top_k).collect()]
        return not kth or bound <= top_rel * (kth[-1] - bound)

    res = run_rank(g, iterations=iterations, alpha=ALPHA, stop=certified)
    g.release()
    return res.ranks.select(F.col("id").alias("account_id"), "rank")


def graph_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Vertex set derived from the follow rows alone (followers and followees)."""
    return G.vertices_of(follow_edges(spark, base)).select(F.col("id").alias("vertex_id"))


def out_degrees(spark: SparkSession, base: str) -> DataFrame:
    return G.out_degrees(account_vertices(spark, base), follow_edges(spark, base)).select(
        F.col("id").alias("account_id"), "out_degree"
    )


def in_degrees(spark: SparkSession, base: str) -> DataFrame:
    return G.in_degrees(account_vertices(spark, base), follow_edges(spark, base)).select(
        F.col("id").alias("account_id"), "in_degree"
    )


def dangling_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that are the follower of no follows row."""
    return G.dangling_vertices(account_vertices(spark, base), follow_edges(spark, base)).select(
        F.col("id").alias("account_id")
    )


def source_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that are the followee of no follows row."""
    return G.source_vertices(account_vertices(spark, base), follow_edges(spark, base)).select(
        F.col("id").alias("account_id")
    )


def isolated_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with no follows row in either direction."""
    return G.isolated_vertices(account_vertices(spark, base), follow_edges(spark, base)).select(
        F.col("id").alias("account_id")
    )


def follow_graph_summary(spark: SparkSession, base: str) -> DataFrame:
    return G.graph_summary(account_vertices(spark, base), follow_edges(spark, base), extended=True)


def degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    return G.degree_histogram(account_vertices(spark, base), follow_edges(spark, base)).select(
        "direction", "degree", F.col("vertex_count").alias("account_count")
    )


def sink_edges(spark: SparkSession, base: str, sink_id: int = -1) -> DataFrame:
    """Follow edges plus an edge from every dangling account to ``sink_id``."""
    return G.with_sink(account_vertices(spark, base), follow_edges(spark, base), sink_id)


def write_rank_text_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write ``(id,rank)`` lines of ``follows_rank`` into one text file; return the lines."""
    from surfrank.session import work_dir

    ranks = follows_rank(spark, base).withColumnRenamed("account_id", "id")
    target = out or work_dir(spark, "rank-text")
    write_rank_text(ranks, target, single_file=True)
    return rank_lines(ranks).select(F.col("id").alias("account_id"), "line")
