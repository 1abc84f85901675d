"""Graphs derived from order data: the part co-purchase graph and customer order chains.

* Co-purchase: among lines with ``l_quantity >= 40``, within each order sorted by
  ``l_linenumber`` then ``l_partkey``, an edge from each line's part to the next line's
  part. Null ends are dropped, repeated edges count once, self-loops stay. Vertices are
  all parts.
* Order chains: within each customer, orders sorted by ``o_orderdate`` then
  ``o_orderkey``, an edge from each order to the next. Orders without a customer or date
  take no part in chains. Vertices are all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.functions.rank_update import score
from surfrank.operators import graph as G
from surfrank.operators.rank import pagerank
from surfrank.operators.triangles import count_cycles
from surfrank.sources import tables

ALPHA = 0.15
ITERATIONS = 10
MIN_QUANTITY = 40


def copurchase_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive-line part pairs with repeats (one per adjacent pair of large lines)."""
    lines = tables.read_table(spark, base, "lineitem", "l_orderkey", "l_partkey", "l_linenumber", "l_quantity")
    large = lines.where(F.col("l_quantity") >= MIN_QUANTITY)
    # An order has a handful of lines, so each one fits a window of its own.
    following = "lead(l_partkey) over (partition by l_orderkey order by l_linenumber, l_partkey)"
    pairs = large.select(F.col("l_partkey").alias("src"), F.expr(following).alias("dst"))
    return pairs.where("src is not null and dst is not null")


def copurchase_edges(spark: SparkSession, base: str) -> DataFrame:
    return copurchase_pairs(spark, base).distinct()


def part_vertices(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "part", "p_partkey").select(F.col("p_partkey").alias("id"))


def order_chain_edges(spark: SparkSession, base: str) -> DataFrame:
    orders = tables.read_table(spark, base, "orders", "o_orderkey", "o_custkey", "o_orderdate")
    chained = orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    return G.next_in_sequence(chained, "o_orderkey", "o_custkey", ["o_orderdate", "o_orderkey"])


def order_vertices(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "orders", "o_orderkey").select(F.col("o_orderkey").alias("id"))


def _scored(vertices: DataFrame, edges: DataFrame, normalize: bool) -> DataFrame:
    res = pagerank(
        vertices, edges, iterations=ITERATIONS, alpha=ALPHA, normalize=normalize, unique_vertices=True, simple=True
    )
    return res.ranks.select("id", score(F.col("rank"), res.n).alias("score"))


def copurchase_rank(spark: SparkSession, base: str) -> DataFrame:
    """``(id, score)`` per part, ``score = round(rank * N, 6)`` after ten damped steps."""
    return _scored(part_vertices(spark, base), copurchase_pairs(spark, base), normalize=True)


def order_chain_rank(spark: SparkSession, base: str) -> DataFrame:
    """``(id, score)`` per order; out-degree is at most one, messages are undivided."""
    return _scored(order_vertices(spark, base), order_chain_edges(spark, base), normalize=False)


def copurchase_graph_summary(spark: SparkSession, base: str) -> DataFrame:
    return G.graph_summary(part_vertices(spark, base), copurchase_edges(spark, base))


def order_chain_graph_summary(spark: SparkSession, base: str) -> DataFrame:
    return G.graph_summary(order_vertices(spark, base), order_chain_edges(spark, base)).select(
        "vertices", "edges", "dangling", "no_in_edge", "isolated"
    )


def copurchase_triangle_count(spark: SparkSession, base: str) -> DataFrame:
    """Directed 3-cycles of three different parts, each counted once."""
    return count_cycles(copurchase_edges(spark, base))
