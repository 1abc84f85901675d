"""Documents and their token counts in flat token files without an index.

A token file holds ids of a fixed width, each document closed by an end-of-document id. Tasks
read blocks of the files and find the separators with one vectorised comparison. A document
that crosses blocks is stitched with a prefix scan: each block only needs the last separator
before it and the number of separators so far, which come from one small row per block.

Tokens after a file's last separator form a last, unclosed document. An empty file has none,
and a document may have no tokens. Files whose size is not a multiple of the width end in a
broken id, which is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.llm.byte_files import byte_ranges, open_store
from surfrank.session import Workspace


def find_separators(files: DataFrame, separator: int, width: int, block_bytes: int) -> DataFrame:
    """``path, block, nth, at`` of every separator: its number in the block and its place among the file's ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, stop in zip(*(batch[c].to_pylist() for c in ("path", "start", "stop"))):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    data = file.read_at(stop - start, start)
                at = np.flatnonzero(np.frombuffer(data, f"<u{width}", len(data) // width) == separator)
                yield pa.RecordBatch.from_pydict(
                    {"path": pa.repeat(path, len(at)), "block": pa.repeat(start, len(at)), "nth": pa.array(np.arange(len(at))), "at": pa.array(at + start // width)}
                )

    return byte_ranges(files, block_bytes).mapInArrow(run, "path string, block long, nth long, at long")


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_bytes: int = 8 << 20) -> DataFrame:
    """Return ``path, document, start, n_tokens`` for token files given as ``path, length`` rows.

    ``document`` numbers a file's documents from 0 and ``start`` is the place of its first id.
    ``width`` is the bytes of an id, of which ``block_bytes`` is a multiple.
    """
    if width not in (1, 2, 4, 8) or block_bytes % width:
        raise ValueError("width must be 1, 2, 4 or 8 bytes and divide block_bytes")
    space = Workspace(files.sparkSession, "token-counts")
    found = space.save(find_separators(files, separator, width, block_bytes), "separators")
    blocks = found.groupBy("path", "block").agg(F.count("*").alias("n"), F.max("at").alias("last"))
    before = "over (partition by path order by block rows between unbounded preceding and 1 preceding)"
    carried = blocks.select("path", "block", F.expr(f"coalesce(sum(n) {before}, 0)").alias("earlier"), F.expr(f"coalesce(max(last) {before}, -1)").alias("carry"))
    # Within a block, the separator before the n-th one is the one numbered n - 1.
    previous = found.select("path", "block", (F.col("nth") + 1).alias("nth"), F.col("at").alias("previous"))
    closed = found.join(previous, ["path", "block", "nth"], "left").join(carried, ["path", "block"])
    start = F.coalesce("previous", "carry") + 1
    documents = closed.select("path", (F.col("earlier") + F.col("nth")).alias("document"), start.alias("start"), (F.col("at") - start).alias("n_tokens"))
    ends = found.groupBy("path").agg(F.count("*").alias("document"), F.max("at").alias("last"))
    total, begin = F.floor(F.col("length") / width), F.coalesce(F.col("last") + 1, F.lit(0))
    open_ends = files.join(ends, "path", "left").where(total > begin)
    return documents.union(open_ends.select("path", F.coalesce("document", F.lit(0)), begin, total - begin))
