"""Known figures of the co-purchase and order-chain graphs, and the structural summary on small graphs."""

import pytest

from surfrank.operators.graph import graph_summary
from surfrank.plans import commerce_graphs
from tests.conftest import data_root


@pytest.mark.parametrize("scale, triangles", [("sf0.001", 5), ("sf0.01", 10), ("sf0.1", 6)])
def test_copurchase_triangles(spark, scale, triangles):
    assert commerce_graphs.copurchase_triangle_count(spark, f"{data_root()}/{scale}").first()[0] == triangles


def test_copurchase_summary(spark):
    row = commerce_graphs.copurchase_graph_summary(spark, f"{data_root()}/sf0.01").first()
    assert tuple(row) == (2000, 4369, 205, 222, 44, 1, 8)


@pytest.mark.parametrize(
    "scale, counts", [("sf0.01", (15_000, 13_500, 1_500, 1_500, 2)), ("sf0.1", (150_000, 135_001, 14_999, 14_999, 6))]
)
def test_order_chain_summary(spark, scale, counts):
    assert tuple(commerce_graphs.order_chain_graph_summary(spark, f"{data_root()}/{scale}").first()) == counts


def test_most_central_parts(spark):
    ranks = commerce_graphs.copurchase_rank(spark, f"{data_root()}/sf0.01")
    top = ranks.orderBy("score", ascending=False).limit(3).collect()
    assert [tuple(r) for r in top] == [(151, 5.945905), (982, 4.524292), (958, 4.485084)]


def test_order_chain_scores(spark):
    scores = [r["score"] for r in commerce_graphs.order_chain_rank(spark, f"{data_root()}/sf0.01").collect()]
    assert (len(scores), max(scores)) == (15_000, 1.598577)


def test_summary_counts_unknown_and_null_ends(spark):
    vertices = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "id long")
    edges = spark.createDataFrame([(1, 2), (1, 1), (1, 9), (3, None), (8, 2)], "src long, dst long")
    row = graph_summary(vertices, edges, extended=True).first().asDict()
    assert row == {
        "vertices": 5, "edges": 5, "dangling": 3, "no_in_edge": 3, "isolated": 2, "self_loops": 1,
        "unknown_targets": 2, "max_out_degree": 3, "max_in_degree": 2,
    }
    assert tuple(graph_summary(vertices.limit(0), edges.limit(0)).first()) == (0,) * 7
