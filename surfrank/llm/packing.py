"""Packing of tokenised documents into training sequences of a fixed size, by best-two-fit.

A document's ids, with an end mark, stay together unless they exceed a sequence. Longer ones
are cut into full sequences, and only their first piece is shorter.

How well pieces fit depends on their lengths alone, of which there are no more than a
sequence has tokens. So the plan is made from the count of pieces by length: a *bin* is a
set of lengths, used as often as the counts allow. A bin is filled greedily, always with the
longest piece that fits. Then its shortest piece is replaced by two unpacked ones if they
fill the gap left more tightly. The plan's size depends on the sequence size, not on the
number of documents. Each piece then finds its place from its number among pieces of its
length: tasks number their own pieces, and the counts of earlier tasks are added.

A null or empty text still has its end mark. Rows with a null or repeated id are packed like
any others.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.tokens import encoder, read_vocabulary, vocabulary_path
from surfrank.session import Workspace

SEQUENCE_TOKENS = 1024
END_ID = 2
_PIECES = "id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def _pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int) -> DataFrame:
    """All pieces of ``id, text`` rows; ``nth`` numbers a task's pieces of each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(vocabulary).encode_ordinary, TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = np.append(np.array(encode(text.as_py() or ""), "<u4"), end)
                first = len(ids) % size or size
                start = 0
                for piece, stop in enumerate(range(first, len(ids) + 1, size)):
                    length = stop - start
                    rows.append((i, piece, start, length, zlib.crc32(ids[start:stop].tobytes()), task, seen[length]))
                    seen[length] += 1
                    start = stop
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                names = [f.split()[0] for f in _PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.mapInArrow(run, _PIECES)


def plan_bins(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Bins, as (lengths, times used), that hold ``counts[length]`` pieces of each length."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    bins = []
    while left.any():
        used, gap = [], size
        while gap:
            fits = np.flatnonzero(left[: gap + 1])
            if not len(fits):
                break
            used.append(int(fits[-1]))
            left[fits[-1]] -= 1
            gap -= used[-1]
        if gap and len(used) > 1:
            room = gap + used[-1]
            small = np.flatnonzero(left[: room + 1])
            # For each piece, the longest other one that still fits beside it.
            at = np.searchsorted(small, room - small, "right") - 1
            alone = (at >= 0) & (small[at] == small) & (left[small] < 2)
            at = np.where(alone, at - 1, at)
            sums = np.where(at >= 0, small + small[at], 0)
            if len(sums) and sums.max() > used[-1]:
                best = int(sums.argmax())
                left[used.pop()] += 1
                used += [int(small[best]), int(small[at[best]])]
                left[used[-2]] -= 1
                left[used[-1]] -= 1
        need = Counter(used)
        more = min(int(left[length]) // n for length, n in need.items())
        for length, n in need.items():
            left[length] -= n * more
        bins.append((used, more + 1))
    return bins


def _places(bins: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first, last, sequence, offset): where pieces go, by their number among equal lengths."""
    rows, taken, sequence = [], Counter(), 0
    for lengths, times in bins:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], taken[length] + times - 1, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return rows


def pack_documents(
    docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text", size: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Return a row per piece: ``id, piece, start, length, ids_crc32, sequence_id, offset``."""
    spark = docs.sparkSession
    space = Workspace(spark, "packing")
    source = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    pieces = space.save(_pieces(source, read_vocabulary(vocabulary_file), size, end_id), "pieces")
    by_task = space.save(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "counts")
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(_places(plan_bins(counts, size)), "length long, first long, last long, sequence long, offset long")
    earlier = F.expr("sum(n) over (partition by length order by task) - n").alias("earlier")
    numbered = pieces.join(by_task.select("task", "length", earlier), ["task", "length"]).withColumn("number", F.col("nth") + F.col("earlier"))
    placed = numbered.join(F.broadcast(places), "length").where("number between first and last")
    return placed.select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, vocabulary_path()).withColumnRenamed("id", "doc_id")
