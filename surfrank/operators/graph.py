"""Structural operators on an edge list ``(src, dst)`` and a vertex table ``(id)``.

Every operator is a plain DataFrame plan. Aggregations run with partial (map-side)
aggregation, so a followee that holds a large share of all edges is collapsed to one row per
map task before the shuffle; anti-joins are taken against the *distinct* endpoints for the
same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_edges(df: DataFrame, src: str = "follower_id", dst: str = "followee_id") -> DataFrame:
    """Distinct ``(src, dst)`` pairs; repeated rows and re-follows count once, self-loops stay."""
    return df.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    """The vertex set of an edge list: every id that occurs at either end, once."""
    return (
        edges.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
    )


def _sources(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).distinct()


def _targets(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("id")).distinct()


def out_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` for every vertex; counts edges as given (pass distinct edges)."""
    deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    return vertices.join(deg, "id", "left").select(
        "id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")
    )


def in_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, in_degree)`` for every vertex; counts edges as given (pass distinct edges)."""
    deg = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return vertices.join(deg, "id", "left").select(
        "id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")
    )


def dangling_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices with no out-edge (to any id, known or not)."""
    return vertices.join(_sources(edges), "id", "left_anti")


def source_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices with no in-edge."""
    return vertices.join(_targets(edges), "id", "left_anti")


def isolated_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices with no edge in either direction; a self-loop is an edge."""
    return vertices.join(vertices_of(edges), "id", "left_anti")


def with_sink(vertices: DataFrame, edges: DataFrame, sink_id: int = -1) -> DataFrame:
    """Distinct edges plus one edge ``(v, sink_id)`` from every dangling vertex.

    In one rank step the sink then receives exactly the dangling mass. ``sink_id`` must not
    be a vertex or an edge endpoint; this is checked with one distributed ``limit(1)`` probe.
    """
    sink = F.lit(int(sink_id)).cast("bigint")
    edges = edges.select("src", "dst").distinct()
    used = (
        vertices.select("id").where(F.col("id") == sink)
        .unionByName(edges.select(F.col("src").alias("id")).where(F.col("src") == sink))
        .unionByName(edges.select(F.col("dst").alias("id")).where(F.col("dst") == sink))
    )
    if used.limit(1).count() > 0:
        raise ValueError(f"sink_id {sink_id} is already used by a vertex or an edge")
    to_sink = dangling_vertices(vertices.select("id"), edges).select(
        F.col("id").alias("src"), sink.alias("dst")
    )
    return edges.unionByName(to_sink)


def graph_summary(vertices: DataFrame, edges: DataFrame, *, extended: bool = False) -> DataFrame:
    """One row of structural counts over a vertex table and an edge list.

    ``vertices, edges, dangling, no_in_edge, isolated, self_loops, max_out_degree``; with
    ``extended`` also ``unknown_targets`` and ``max_in_degree``. Degrees are over vertices.

    Every edge gives a row to each of its ends, and all counts follow from one aggregate per
    id, so the edges are read and shuffled once. A null id matches no vertex.
    """
    end = "struct({} as id, 0L as listed, {} as o, {} as i, {} as loops)"
    ends = edges.selectExpr(
        f"inline(array({end.format('src', '1L', '0L', 'if(src = dst, 1L, 0L)')}, {end.format('dst', '0L', '1L', '0L')}))"
    )
    listed = vertices.selectExpr("id", "1L as listed", "0L as o", "0L as i", "0L as loops")
    per_id = ends.unionByName(listed).groupBy("id").agg(*[F.sum(c).alias(c) for c in ("listed", "o", "i", "loops")])
    known = per_id.selectExpr("*", "if(id is null, 0L, o) as own_out", "if(id is null, 0L, i) as own_in")
    counts = {
        "vertices": "sum(listed)",
        "edges": "sum(o)",
        "dangling": "sum(listed) filter (where own_out = 0)",
        "no_in_edge": "sum(listed) filter (where own_in = 0)",
        "isolated": "sum(listed) filter (where own_out = 0 and own_in = 0)",
        "self_loops": "sum(loops)",
        "unknown_targets": "sum(i) filter (where listed = 0 or id is null)",
        "max_out_degree": "max(own_out) filter (where listed > 0)",
        "max_in_degree": "max(own_in) filter (where listed > 0)",
    }
    wanted = [c for c in counts if extended or c not in ("unknown_targets", "max_in_degree")]
    return known.agg(*[F.expr(f"coalesce({counts[c]}, 0L)").alias(c) for c in wanted])


def degree_histogram(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(direction, degree, vertex_count)``: how many vertices have each out- and in-degree."""
    out_h = (
        out_degrees(vertices, edges)
        .groupBy(F.col("out_degree").alias("degree"))
        .agg(F.count(F.lit(1)).alias("vertex_count"))
        .select(F.lit("out").alias("direction"), "degree", "vertex_count")
    )
    in_h = (
        in_degrees(vertices, edges)
        .groupBy(F.col("in_degree").alias("degree"))
        .agg(F.count(F.lit(1)).alias("vertex_count"))
        .select(F.lit("in").alias("direction"), "degree", "vertex_count")
    )
    return out_h.unionByName(in_h)


def next_in_sequence(
    df: DataFrame, key: str, group: str, order: list[str], partitions: int | None = None
) -> DataFrame:
    """Edges from each row's ``key`` to the next row's ``key`` within ``group``.

    Rows are ordered by ``group`` then ``order`` (ascending, nulls first). A plain window
    partitioned by ``group`` would put a hot group (one customer with a third of all orders)
    into one task, so the rows are range-partitioned on the full sort key instead: a large
    group is cut across several partitions, successors are found inside each
    (partition, group) slice, and the one successor per partition boundary is patched from a
    table of the first and last row of each partition (two rows per partition). The range
    assignment is written once so that both branches see the same partitions. Edges with a
    null end are dropped.
    """
    from pyspark.sql import Window

    from surfrank.session import materialize

    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [f"_s{i}" for i in range(len(order) + 1)]
    group_c, order_c = names[0], names[1:]
    keyed = df.select(
        F.col(key).alias("_key"), *[F.col(c).alias(n) for c, n in zip([group, *order], names)]
    )
    ranged = materialize(
        keyed.repartitionByRange(n_parts, *[F.col(c).asc_nulls_first() for c in names])
        .withColumn("_part", F.spark_partition_id()),
        "sequence",
    )
    w = Window.partitionBy("_part", group_c).orderBy(*[F.col(c).asc_nulls_first() for c in order_c])
    inner = ranged.select(F.col("_key").alias("src"), F.lead("_key").over(w).alias("dst"))
    row = F.struct(*[F.col(c) for c in names], F.col("_key"))
    bounds = ranged.groupBy("_part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    nxt = Window.orderBy("_part")
    boundary = (
        bounds.select("_part", "last", F.lead("first").over(nxt).alias("next_first"))
        .where(F.col("next_first").isNotNull())
        .where(F.col("last")[group_c].eqNullSafe(F.col("next_first")[group_c]))
        .select(F.col("last._key").alias("src"), F.col("next_first._key").alias("dst"))
    )
    return inner.unionByName(boundary).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
