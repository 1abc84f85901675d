"""Exact ranks on small graphs whose values were derived by hand (exact fractions)."""

import pytest
from pyspark.sql import functions as F

from surfrank.operators import graph as G
from surfrank.operators.rank import pagerank, prepare_graph, run_rank
from surfrank.sources.generators import chain_adjacency, chain_edges, chain_vertices

# Rank after 10 steps by position p in a chain of length k (alpha = 0.15, uniform start).
CHAIN = {
    2: {1: 1.754529316786e-01, 2: 3.245470683214e-01},
    3: {1: 6.143256673490e-02, 2: 1.137330634345e-01, 3: 1.581677031639e-01},
    100: {1: 1.588812573561e-05, 2: 2.939122052334e-05, 3: 4.086705694684e-05, 10: 8.501325886262e-05, 11: 1.047006992967e-04},
}


def _ranks(df):
    return {r["id"]: r["rank"] for r in df.collect()}


@pytest.mark.parametrize("k", [1, 2, 3, 100])
def test_chain_ranks(spark, k):
    res = pagerank(chain_vertices(spark, k), chain_edges(spark, k), iterations=10)
    ranks = _ranks(res.ranks)
    assert len(ranks) == k * k
    assert sum(ranks.values()) == pytest.approx(1.0, rel=1e-12)
    if k == 1:
        assert ranks[1] == pytest.approx(1.0, rel=1e-12)
        return
    for vid, r in ranks.items():
        p = (vid - 1) % k + 1
        want = CHAIN[k].get(p, CHAIN[k].get(11) if p >= 11 else None)
        if want is not None:
            assert r == pytest.approx(want, rel=1e-9)


def test_chain_dangling_mass_trace(spark):
    res = pagerank(chain_vertices(spark, 3), chain_edges(spark, 3), iterations=10, trace=True)
    masses = [s.dangling_mass for s in res.trace]
    assert masses[0] == pytest.approx(1 / 3, rel=1e-12)
    assert masses[1] == pytest.approx(0.427777777778, rel=1e-9)
    assert masses[9] == pytest.approx(0.473991883075, rel=1e-9)


def test_chain_generators_agree(spark):
    adj = chain_adjacency(spark, 4)
    from surfrank.operators.adjacency import to_edges

    a = sorted(tuple(r) for r in to_edges(adj).collect())
    b = sorted(tuple(r) for r in chain_edges(spark, 4).collect())
    assert a == b
    with pytest.raises(ValueError):
        chain_edges(spark, 0)


BRANCH_V = [0, 1, 2, 3, 4]
BRANCH_E = [(0, 1), (0, 2), (1, 2), (2, 0), (2, 3)]


def _branching(spark):
    v = spark.createDataFrame([(i,) for i in BRANCH_V], "id BIGINT")
    e = spark.createDataFrame(BRANCH_E, "src BIGINT, dst BIGINT")
    return v, e


@pytest.mark.parametrize(
    "iterations,normalize,want",
    [
        (10, True, [0.215229201938, 0.171635439899, 0.317692917697, 0.215229201938, 0.080213238527]),
        (10, False, [4.650155456343, 3.709303236723, 6.098641555380, 4.650155456343, 0.721684825982]),
    ],
)
def test_branching_graph(spark, iterations, normalize, want):
    v, e = _branching(spark)
    ranks = _ranks(pagerank(v, e, iterations=iterations, normalize=normalize).ranks)
    for vid, w in zip(BRANCH_V, want):
        assert ranks[vid] == pytest.approx(w, rel=1e-9)


def test_branching_one_step(spark):
    v, e = _branching(spark)
    ranks = _ranks(pagerank(v, e, iterations=1).ranks)
    assert [round(ranks[i], 3) for i in BRANCH_V] == [0.183, 0.183, 0.353, 0.183, 0.098]


def test_unknown_target_is_lost_but_counts_toward_out_degree(spark):
    v = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    e = spark.createDataFrame([(1, 2), (1, 9)], "src BIGINT, dst BIGINT")
    ranks = _ranks(pagerank(v, e, iterations=1).ranks)
    assert set(ranks) == {1, 2}
    assert ranks[1] == pytest.approx(0.2875, rel=1e-12)
    assert ranks[2] == pytest.approx(0.5, rel=1e-12)


def test_cycle_without_dangling_vertex(spark):
    v = spark.createDataFrame([(1,), (2,), (3,)], "id BIGINT")
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src BIGINT, dst BIGINT")
    res = pagerank(v, e, iterations=10, trace=True)
    assert all(s.dangling_mass == 0.0 for s in res.trace)
    for r in _ranks(res.ranks).values():
        assert r == pytest.approx(1 / 3, rel=1e-12)


def test_no_edges_and_empty_graph(spark):
    v = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    e = spark.createDataFrame([], "src BIGINT, dst BIGINT")
    assert _ranks(pagerank(v, e).ranks) == {1: pytest.approx(0.5), 2: pytest.approx(0.5)}
    empty = spark.createDataFrame([], "id BIGINT")
    assert pagerank(empty, e).ranks.count() == 0


def test_resume_equals_uninterrupted(spark):
    """Four steps, then six more from the saved ranks, equal ten steps."""
    v, e = _branching(spark)
    g = prepare_graph(v, e)
    ten = _ranks(run_rank(g, iterations=10).ranks)
    four = run_rank(g, iterations=4).ranks
    six = _ranks(run_rank(g, iterations=6, start=four).ranks)
    for k in ten:
        assert six[k] == pytest.approx(ten[k], rel=1e-12)


def test_ranks_do_not_depend_on_relabelling(spark):
    v, e = _branching(spark)
    base = _ranks(pagerank(v, e).ranks)
    shift = 1 << 60
    v2 = v.select((F.col("id") + shift).alias("id"))
    e2 = e.select((F.col("src") + shift).alias("src"), (F.col("dst") + shift).alias("dst"))
    moved = _ranks(pagerank(v2, e2).ranks)
    for k, r in base.items():
        assert moved[k + shift] == pytest.approx(r, rel=1e-12)


def test_every_rank_at_least_teleport_share(spark):
    v, e = _branching(spark)
    for r in _ranks(pagerank(v, e).ranks).values():
        assert r >= 0.15 / 5 - 1e-15


def test_sink_inflow_equals_dangling_mass(spark):
    v, e = _branching(spark)
    with_sink = G.with_sink(v, e, -1)
    dangling = {r["id"] for r in G.dangling_vertices(v, e).collect()}
    start = spark.createDataFrame([(0, 0.1), (1, 0.2), (2, 0.3), (3, 0.25), (4, 0.15)], "id BIGINT, rank DOUBLE")
    out = {r["src"]: r["n"] for r in with_sink.groupBy("src").agg(F.count("*").alias("n")).collect()}
    sent = sum(r["rank"] / out[r["id"]] for r in start.collect() if r["id"] in dangling)
    mass = sum(r["rank"] for r in start.collect() if r["id"] in dangling)
    assert sent == pytest.approx(mass, rel=1e-12)
    with pytest.raises(ValueError):
        G.with_sink(v, e, 3)
