"""Binary files that tasks write whole and read by byte ranges, on any file system of pyarrow.

Spark's own readers hand a binary file over in one piece. Formats without an index are read
here in ranges of a fixed size instead, so that one large file keeps many tasks busy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 16 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it. ``file:/x`` is taken as well."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(folder: str, ending: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file with a name of its own, so that attempts of a task never meet.

    Readers take the names from the rows that successful tasks return. What a failed attempt
    has left is never read.
    """
    store, base = open_store(folder)
    store.create_dir(base, recursive=True)
    name = f"part-{uuid.uuid4().hex}{ending}"
    with store.open_output_stream(f"{base}/{name}", compression=None) as out:
        yield f"{folder.rstrip('/')}/{name}", out


def byte_ranges(files: DataFrame, size: int = RANGE_BYTES) -> DataFrame:
    """``path, start, stop`` for all parts of ``path, length`` rows, dealt over the cluster."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))).alias("start")
    ranges = files.where("length > 0").select("path", "length", starts)
    return ranges.select("path", "start", F.least(F.col("start") + size, "length").alias("stop")).repartition("path", "start")


def stored_files(spark, folder: str, pattern: str) -> DataFrame:
    """``path, length`` of the files in a folder; their contents are not read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "length")
