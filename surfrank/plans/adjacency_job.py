"""The adjacency-text ranking job and the record-level jobs around it.

The job reads ``id:neighbours:rank`` lines, sets malformed lines aside with their file, line
number and reason, keeps one record per id, runs damped ranking from the stored ranks and
writes adjacency text that is valid input again (4 steps then 6 steps equal 10 steps). The
folder of a run also holds its records and its last finished step. A call with the folder of a
stopped run goes on from there; use another folder for other input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.functions.adjacency_grammar import format_line, parse_lines
from surfrank.operators import adjacency as A
from surfrank.operators.events import latest_rows
from surfrank.operators.rank import RankResult, prepare_graph, run_rank, trace_frame
from surfrank.session import path_exists, work_dir
from surfrank.sources import tables
from surfrank.sources.adjacency_text import write_adjacency_text

log = logging.getLogger(__name__)

ALPHA = 0.15
ITERATIONS = 10


def parsed_lines(spark: SparkSession, base: str) -> DataFrame:
    return parse_lines(tables.adjacency_lines(spark, base))


def parse_adjacency_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line parsed, or the reason it is malformed: ``file, line_no, id, neighbors, rank, error``."""
    return parsed_lines(spark, base).select("file", "line_no", "id", "neighbors", "rank", "error")


def dedupe_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """One record per id among the well-formed lines (greatest rank, then greatest list)."""
    return A.dedupe_records(A.well_formed(parsed_lines(spark, base)))


def adjacency_edges(spark: SparkSession, base: str) -> DataFrame:
    return A.to_edges(dedupe_adjacency(spark, base))


def order_by_id_text(spark: SparkSession, base: str) -> DataFrame:
    return A.order_by_id_text(dedupe_adjacency(spark, base))


def write_adjacency_text_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated records as adjacency text; return ``(id, line)``."""
    records = dedupe_adjacency(spark, base)
    write_adjacency_text(records, out or work_dir(spark, "adjacency-text"))
    return A.to_lines(records)


def rank_adjacency(
    records: DataFrame,
    *,
    iterations: int = ITERATIONS,
    alpha: float = ALPHA,
    normalize: bool = True,
    trace: bool = False,
    steps: str | None = None,
) -> tuple[DataFrame, RankResult]:
    """Rank deduplicated records from their stored ranks; keep each record's list.

    ``out(u)`` is the list length (repeats, self-loops and unknown ids included); messages
    to ids without a record are lost; the start ranks are not rescaled.
    """
    g = prepare_graph(records.select("id"), A.to_edges(records), normalize=normalize, unique_vertices=True, job="adjacency-rank")
    res = run_rank(g, iterations=iterations, alpha=alpha, start=records.select("id", "rank"), trace=trace, log=steps)
    g.release()
    for st in res.trace:
        log.info("iteration %d: dangling mass %.17g, total %.17g", st.iteration, st.dangling_mass, st.total_mass)
    out = records.select("id", "neighbors").join(res.ranks, "id")
    return out, res


def run_adjacency_job(
    spark: SparkSession,
    lines: DataFrame,
    out: str,
    *,
    iterations: int = ITERATIONS,
    alpha: float = ALPHA,
    events: DataFrame | None = None,
) -> tuple[DataFrame, RankResult]:
    """The whole job over a DataFrame of ``file, line_no, line``.

    Writes ``out/quarantine`` (malformed lines with reason), ``out/records`` (one record per
    id, Parquet), ``out/steps`` (the ranks after the last finished step) and ``out/adjacency``
    (the result as adjacency text), and returns the result records and the statistics of the
    steps made. With ``events``, the records are first brought up to date with these follows
    and unfollows; new ones start with an equal share of the rank.
    """
    if not path_exists(spark, f"{out}/records/_SUCCESS"):
        parsed = parse_lines(lines, keep=("file", "line_no", "line"))
        A.malformed(parsed).select("file", "line_no", "error", "line").write.mode("overwrite").parquet(f"{out}/quarantine")
        current = A.dedupe_records(A.well_formed(parsed))
        if events is not None:
            current = A.apply_follows(current, latest_rows(events))
        current.write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    if events is not None:
        records = records.fillna(1 / max(records.count(), 1), ["rank"])
    ranked, res = rank_adjacency(records, iterations=iterations, alpha=alpha, trace=True, steps=f"{out}/steps")
    ranked.write.mode("overwrite").parquet(f"{out}/ranked")
    result = spark.read.parquet(f"{out}/ranked")
    write_adjacency_text(result, f"{out}/adjacency")
    return result, res


def adjacency_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency text files under ``path`` as ``file, line_no, line`` for ``run_adjacency_job``.

    A large file is read in several splits, and a task may hold splits of several files in any
    order. So lines are numbered within their split, and the lines of the file's earlier
    splits are added; the table of splits is small and joined by file and split.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    counts = raw.groupBy("file", "split").agg(F.count("*").alias("n"))
    earlier = F.expr("sum(n) over (partition by file order by split) - n").alias("earlier")
    nth = F.expr("row_number() over (partition by file, split order by seq)")
    return (
        raw.withColumn("nth", nth)
        .join(counts.select("file", "split", earlier), ["file", "split"])
        .select("file", (F.col("nth") + F.col("earlier")).alias("line_no"), "line")
    )


def adjacency_text_rank(
    spark: SparkSession, path: str, out: str | None = None, iterations: int = ITERATIONS, alpha: float = ALPHA
) -> DataFrame:
    """The ranking job over adjacency text files, such as an earlier run wrote to ``adjacency``."""
    target = out or work_dir(spark, "adjacency-job")
    result, _ = run_adjacency_job(spark, adjacency_text_lines(spark, path), target, iterations=iterations, alpha=alpha)
    return result.select("id", "neighbors", "rank")


def adjacency_rank_job(
    spark: SparkSession, base: str, out: str | None = None, iterations: int = ITERATIONS, alpha: float = ALPHA
) -> DataFrame:
    """Ten damped steps from the stored ranks of the ``adjacency_lines`` table."""
    target = out or work_dir(spark, "adjacency-job")
    result, _ = run_adjacency_job(spark, tables.adjacency_lines(spark, base), target, iterations=iterations, alpha=alpha)
    return result.select("id", "neighbors", "rank")


def adjacency_snapshot_refresh(
    spark: SparkSession, base: str, out: str | None = None, snapshot: str | None = None, iterations: int = ITERATIONS, alpha: float = ALPHA
) -> DataFrame:
    """The next adjacency snapshot: the last one with later follows and unfollows, ranked on.

    The last snapshot is the ``adjacency_lines`` table, or the adjacency text in the folder
    ``snapshot``; the changes are those of the ``follow_events`` table.
    """
    lines = adjacency_text_lines(spark, snapshot) if snapshot else tables.adjacency_lines(spark, base)
    target = out or work_dir(spark, "snapshot-refresh")
    result, _ = run_adjacency_job(spark, lines, target, iterations=iterations, alpha=alpha, events=tables.follow_events(spark, base))
    return result.select("id", "neighbors", "rank")


def adjacency_rank_trace(spark: SparkSession, base: str) -> DataFrame:
    """Dangling mass entering and total rank after each step of ``adjacency_rank_job``."""
    _, res = run_adjacency_job(spark, tables.adjacency_lines(spark, base), work_dir(spark, "adjacency-job"))
    return trace_frame(spark, res.trace)


def follows_to_adjacency_text(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Adjacency records of the follow graph with a uniform start, written as text.

    One record per account; the list is the account's distinct followees in ascending
    order (any id, itself included). The edges are shuffled once, by follower: distinct
    pairs and the per-follower lists both reuse that partitioning.
    """
    from surfrank.session import shuffle_partitions

    acc = tables.accounts(spark, base)
    n = acc.count()
    fol = tables.follows(spark, base).select(
        F.col("follower_id").alias("id"), F.col("followee_id").alias("dst")
    ).where(F.col("id").isNotNull() & F.col("dst").isNotNull())
    lists = (
        fol.repartition(shuffle_partitions(spark), "id")
        .distinct()
        .groupBy("id")
        .agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))
    )
    empty = F.array().cast("array<bigint>")
    records = acc.join(lists, "id", "left").select(
        "id", F.coalesce("neighbors", empty).alias("neighbors"), F.lit(1.0 / n if n else 0.0).alias("rank")
    )
    target = out or work_dir(spark, "follows-adjacency")
    records = records.withColumn("line", format_line(F.col("id"), F.col("neighbors"), F.col("rank")))
    records.write.mode("overwrite").parquet(f"{target}/records")
    written = spark.read.parquet(f"{target}/records")
    written.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{target}/adjacency")
    return written
