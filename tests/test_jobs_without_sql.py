"""Jobs without a reference statement: checked by round trips, brute force and error bounds."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from surfrank.functions.adjacency_grammar import parse_lines
from surfrank.operators.rank import run_rank
from surfrank.plans import adjacency_job as AJ
from surfrank.plans import follow_graph as FG
from surfrank.plans import follow_triangles as FT
from surfrank.plans import legacy_adjacency as L
from surfrank.plans import run_checkpoints as RC
from surfrank.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return f"{data_root()}/sf0.01"


def _map(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_approx_distinct_followers_within_bound(spark, base):
    est = _map(FT.approx_distinct_followers(spark, base), "followee_id", "followers_estimate")
    exact = _map(
        tables.follows(spark, base).groupBy("followee_id").agg(F.countDistinct("follower_id").alias("n")),
        "followee_id", "n",
    )
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n), (k, est[k], n)


def test_approx_triangles_within_a_tenth(spark, base):
    exact = FT.follower_triangle_count(spark, base).collect()[0][0]
    assert abs(FT.approx_follower_triangles(spark, base).collect()[0][0] - exact) <= 0.1 * exact


def test_approx_rank_within_bound(spark, base):
    exact = _map(FG.follows_rank(spark, base), "account_id", "rank")
    est = _map(FG.approx_rank(spark, base), "account_id", "rank")
    assert set(est) == set(exact)
    assert sum(abs(est[k] - exact[k]) for k in exact) <= 0.05
    for k in sorted(exact, key=exact.get, reverse=True)[:10]:
        assert abs(est[k] - exact[k]) <= 0.1 * exact[k]


def test_rank_to_tolerance_stops_at_first_small_change(spark, base):
    res = FG.rank_to_tolerance(spark, base, tol=1e-4, max_iterations=30)
    t = res.select("iterations").first()[0]
    g = FG.follow_rank_graph(spark, base)
    run = run_rank(g, iterations=t, trace=True)
    assert run.trace[-1].l1_change < 1e-4
    assert all(s.l1_change >= 1e-4 for s in run.trace[:-1])
    got = _map(res, "account_id", "rank")
    for r in run.ranks.collect():
        assert got[r["id"]] == pytest.approx(r["rank"], rel=1e-12)


def test_adjacency_text_jobs_parse_back(spark, base, scratch):
    written = AJ.write_adjacency_text_job(spark, base, os.path.join(scratch, "adj"))
    parsed = parse_lines(written.select(F.lit("w").alias("file"), F.col("id").alias("line_no"), "line"))
    assert parsed.where(F.col("error").isNotNull()).count() == 0
    want = sorted(tuple(r) for r in AJ.dedupe_adjacency(spark, base).collect())
    assert sorted(tuple(r) for r in parsed.select("id", "neighbors", "rank").collect()) == want

    recs = AJ.follows_to_adjacency_text(spark, base, os.path.join(scratch, "fol"))
    p = parse_lines(recs.select(F.lit("f").alias("file"), F.col("id").alias("line_no"), "line"))
    joined = recs.join(p.select(F.col("line_no").alias("id"), F.col("id").alias("pid"),
                                F.col("neighbors").alias("pn"), F.col("rank").alias("pr")), "id")
    bad = joined.where((F.col("pid") != F.col("id")) | (F.col("pn") != F.col("neighbors")) | (F.col("pr") != F.col("rank")))
    assert bad.count() == 0
    n = tables.accounts(spark, base).count()
    assert recs.count() == n


def _legacy_brute(lines, iterations=10):
    """The original job's arithmetic, written out directly for a few lines."""
    recs = []
    for line in lines:
        parts = line.split(":")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) < 3:
            continue
        try:
            rank = float(parts[2])
            num = int(parts[0])
        except ValueError:
            continue
        nb = None if parts[1] == "" else [x for x in parts[1].split(",")]
        while nb and nb[-1] == "":
            nb.pop()
        recs.append((parts[0], nb, rank, num))
    two63 = 2.0 ** 63
    for _ in range(iterations):
        counter = 0
        for _, _, r, num in recs:
            if num % 1000 == 0:
                x = r * two63
                counter += 9223372036854775807 if x >= two63 else int(x)
        counter = (counter + 2**63) % 2**64 - 2**63
        mass = counter / two63
        inflow, keep = {}, {}
        for i, nb, r, num in recs:
            for n in nb or []:
                inflow[n] = inflow.get(n, 0.0) + r
            if i not in keep or (r, nb or []) > (keep[i][1], keep[i][0] or []):
                keep[i] = (nb, r, num)
        recs = [(i, nb, 0.15 * (1.0 / 1e6) + 0.85 * (mass / 1e6 + inflow.get(i, 0.0)), num) for i, (nb, r, num) in keep.items()]
    return {i: r for i, _, r, _ in recs}


def test_legacy_matches_brute_force(spark):
    # Made-up lines: a dangling-by-id record with neighbours, text ids that differ only by a
    # leading zero, a duplicate record, a trailing comma and lines the original would reject.
    lines = ["1000:1,2:0.3", "1:2,01:0.2", "01:1000:0.1", "2:1:0.2", "2:1000,:0.25", "3::0.1", "x:1:0.1", "4:1", "2000:3:0.05"]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "file STRING, line_no BIGINT, line STRING")
    got = _map(L.run_legacy(spark, df), "id", "rank")
    want = _legacy_brute(lines)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_checkpoint_restart_finishes_runs(spark, base, scratch):
    out = os.path.join(scratch, "restart")
    res = RC.checkpoint_restart(spark, base, out)
    runs = {r["run_id"]: r for r in tables.rank_runs(spark, base).groupBy("run_id")
            .agg(F.max("iterations_planned").alias("t")).collect()}
    got = res.groupBy("run_id").agg(F.count("*").alias("n"), F.max("iteration").alias("it")).collect()
    n = tables.accounts(spark, base).count()
    assert {r["run_id"] for r in got} == set(runs)
    for r in got:
        assert r["n"] == n and r["it"] == runs[r["run_id"]]["t"]
    # A run that committed nothing and plans ten steps equals a fresh ten-step ranking.
    committed = {r["run_id"] for r in RC.last_committed(spark, base).collect()}
    fresh = [k for k, r in runs.items() if k not in committed and r["t"] == 10]
    if fresh:
        want = _map(FG.follows_rank(spark, base), "account_id", "rank")
        mine = _map(res.where(F.col("run_id") == fresh[0]), "vertex_id", "rank")
        for k, v in want.items():
            assert mine[k] == pytest.approx(v, rel=1e-12)
    # Each new iteration was saved and then logged as committed.
    saved = spark.read.parquet(f"{out}/rank_checkpoints").select("run_id", "iteration").distinct().count()
    logged = spark.read.parquet(f"{out}/rank_runs").where(F.col("state") == "committed").count()
    assert saved == logged > 0


def test_joint_restarts_equal_single_runs_and_continue(spark, base, scratch):
    out, half = os.path.join(scratch, "whole"), os.path.join(scratch, "half")
    got = {(r["run_id"], r["vertex_id"]): r["rank"] for r in RC.checkpoint_restart(spark, base, out).collect()}
    last = {r["run_id"]: r["c"] for r in RC.last_committed(spark, base).collect()}
    g = FG.follow_rank_graph(spark, base)
    runs = tables.rank_runs(spark, base).groupBy("run_id").agg(F.max("iterations_planned").alias("t"), F.max("alpha").alias("alpha")).collect()
    for run in runs:
        c = last.get(run["run_id"], 0)
        rows = RC.checkpoint_rows(spark, base).where((F.col("run_id") == run["run_id"]) & (F.col("iteration") == c))
        start = rows.select(F.col("vertex_id").alias("id"), "rank") if c else None
        single = _map(run_rank(g, iterations=max(run["t"] - c, 0), alpha=run["alpha"], start=start).ranks, "id", "rank")
        assert single == pytest.approx({v: r for (k, v), r in got.items() if k == run["run_id"]}, rel=1e-9)
    g.release()
    # A call that was stopped after a few iterations: a folder with only these, and a partial one that was not logged.
    log = spark.read.parquet(f"{out}/rank_runs")
    first = log.groupBy("run_id").agg((F.min("iteration") + 1).alias("until"))
    log.join(first, "run_id").where("iteration <= until").drop("until").write.parquet(f"{half}/rank_runs")
    saved = spark.read.parquet(f"{out}/rank_checkpoints").join(first, "run_id").where("iteration <= until or iteration = until + 1 and vertex_id % 2 = 0")
    saved.drop("until").write.partitionBy("run_id", "iteration").parquet(f"{half}/rank_checkpoints")
    again = {(r["run_id"], r["vertex_id"]): r["rank"] for r in RC.checkpoint_restart(spark, base, half).collect()}
    assert again == pytest.approx(got, rel=1e-9)
    assert spark.read.parquet(f"{half}/rank_runs").count() == log.count()
    # With everything done, a further call only reads.
    assert RC.checkpoint_restart(spark, base, half).count() == len(got)
    assert spark.read.parquet(f"{half}/rank_runs").count() == log.count()


def test_checkpoint_rank_quantiles_match_exact_positions(spark, base):
    import math

    got = {(r["run_id"], r["iteration"]): r for r in RC.checkpoint_rank_quantiles(spark, base).collect()}
    rows = RC.checkpoint_rows(spark, base).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["run_id"], r["iteration"]), []).append(r["rank"])
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        g = got[key]
        assert g["vertices"] == len(vals)
        assert g["max_rank"] == vals[-1]
        assert g["top_share"] == pytest.approx(vals[-1] / sum(vals), rel=1e-9)
        for p, col in ((0.5, "p50_rank"), (0.9, "p90_rank"), (0.99, "p99_rank")):
            target = max(0, math.ceil(p * len(vals)) - 1)
            pos = vals.index(g[col])
            assert abs(pos - target) <= 1 + len(vals) // 10_000, (key, col)


def test_follow_graph_components_equal_union_find(spark, base):
    from surfrank.plans.follow_components import follow_graph_components

    accounts = {r[0] for r in spark.read.parquet(f"{base}/accounts.parquet").select("account_id").collect()}
    root = {a: a for a in accounts}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in spark.read.parquet(f"{base}/follows.parquet").select("follower_id", "followee_id").collect():
        if a in accounts and b in accounts:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    want = {}
    for a in accounts:
        want[find(a)] = want.get(find(a), 0) + 1
    rows = follow_graph_components(spark, base).collect()
    assert {r["component_id"]: r["accounts"] for r in rows} == want
    assert [r["component_id"] for r in rows if r["is_main"]] == [min(want, key=lambda c: (-want[c], c))]
    assert abs(sum(r["rank_mass"] for r in rows) - sum(r["rank"] for r in FG.follows_rank(spark, base).collect())) < 1e-9
