"""Removal of long byte strings that a corpus holds more than once, by induced suffix sorting.

A byte goes if some string of ``length`` bytes covers it that also starts at another place,
in the same text or in another one. Sorting every suffix of a corpus is not affordable, so
the order is induced from a sparse sample, as suffix-array construction by induced sorting
does from its leftmost-smallest positions:

1. *Sample.* Every window of ``length`` bytes picks one anchor in its first three
   quarters: the place where the hash of the next 32 bytes is least. Equal windows pick the same place, so equal
   strings meet at equal anchors, and each window is a suffix some bytes left of its anchor.
2. *Reduce.* An anchor whose next bytes (a little over a quarter of the length) occur once
   lies in no repeat. Anchors with equal surroundings are merged into one tuple with a count; if the
   count is over one, all of their windows are repeats. Each task merges those of its own texts
   before the shuffle, so a line that fills many texts sends one tuple per task and anchor.
3. *Sort.* The tuples that remain pass through Spark's external sorter, the disk-backed
   queue of this job. They come out by group and by the bytes right of the anchor, and get
   the length of the prefix that neighbours share.
4. *Induce.* Step by step to the left, each group splits by the next byte and keeps its
   order, and range minima carry the shared prefixes along. A window is a repeat if it
   shares ``length`` bytes with a neighbour in its group.

One passage within very many different texts makes a group that no task should hold. Groups
of over ``GROUP_ROWS`` tuples are settled by counting the hashes of their windows instead,
with aggregates that combine before the shuffle; the result is the same.

Null and empty texts have no bytes and stay as they are. Rows that repeat an id and a text
are copies like any others: what is long enough in them goes. An id may be null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.text_scan import byte_table, mix, text_chunks
from surfrank.session import Workspace

SEED_BYTES = 32
SEGMENT = 1 << 18
GROUP_ROWS = 20_000
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACE = np.uint64((1 << 22) - 1)


def _reach(length: int) -> int:
    """The number of places at the start of a window where its anchor may lie."""
    return 3 * length // 4


def _seed_hashes(numbers: np.ndarray) -> np.ndarray:
    """A hash of the 32 numbers from every position on, by doubling the span five times."""
    power, span = _BASE, 1
    while span < SEED_BYTES:
        numbers = numbers[:-span] * np.uint64(power) + numbers[span:]
        power, span = power * power % 2**64, 2 * span
    return mix(numbers)


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of ``size`` values from every position on."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class _Hasher:
    """Hashes of ranges of one array, which may overlap, wherever they start."""

    def __init__(self, numbers: np.ndarray):
        up, down = np.full(len(numbers) + 1, _BASE, np.uint64), np.full(len(numbers) + 1, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        self.down = np.cumprod(down)
        self.sums = np.append(np.uint64(0), np.cumsum(numbers * np.cumprod(up)[:-1]))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64)).view(np.int64)


def sample_anchors(data: np.ndarray, offsets: np.ndarray, length: int, values: np.ndarray) -> dict[str, np.ndarray]:
    """The anchors of all windows within the texts.

    ``anchor - most`` to ``anchor - least`` are the windows that picked an anchor; ``group``
    is the hash of the bytes that all of them share right of it, ``around`` that of all bytes
    they cover. Positions count from the start of the row's text.
    """
    reach = _reach(length)
    found: dict[str, list[np.ndarray]] = {k: [] for k in ("row", "anchor", "least", "most", "group", "around")}
    for base in range(0, len(data) - length + 1, SEGMENT):
        numbers = values[data[base : base + SEGMENT + length - 1]]
        windows = len(numbers) - length + 1
        seeds = _seed_hashes(numbers[: windows + reach - 1 + SEED_BYTES - 1])
        ranked = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64)
        anchor = (_window_minimum(ranked, reach)[:windows] & _PLACE).astype(np.int64)
        at = np.arange(base, base + windows)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, base, base + windows)))
        whole = at + length <= offsets[row + 1]
        fresh = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
        first = np.flatnonzero(fresh & whole)
        closing = np.append(fresh[1:], True) | ~np.append(whole[1:], False)
        last = np.flatnonzero(closing & whole)
        a, hashes = anchor[first], _Hasher(numbers)
        row = row[first]
        for name, x in (
            ("row", row), ("anchor", a + base - offsets[row]), ("least", a - last), ("most", a - first),
            ("group", hashes(a, a + length - reach + 1)), ("around", hashes(first, last + length)),
        ):
            found[name].append(x)
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in found.items()}


def merge_equal(found: dict[str, np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Merge anchors with equal surroundings within one task.

    Returns the first anchor of each kind, how many there are of it, and the spans (``row, start,
    end``) of those that occur several times, joined where they touch.
    """
    by = np.lexsort((found["around"], found["group"]))
    group, around = found["group"][by], found["around"][by]
    new = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (around[1:] != around[:-1]))[: len(by)])
    size = np.diff(np.append(new, len(by)))
    again = np.sort(by[np.repeat(size, size) > 1])
    row, start = found["row"][again], (found["anchor"] - found["most"])[again]
    end = (found["anchor"] - found["least"])[again] + length
    first = np.append(True, (row[1:] != row[:-1]) | (start[1:] > end[:-1]))[: len(again)]
    last = np.append(first[1:], True)[: len(again)]
    return by[new], size, {"row": row[first], "start": start[first], "end": end[last]}


def _sample(docs: DataFrame, length: int) -> DataFrame:
    """Merged anchors with their number ``n``, and rows with only a ``start`` and ``end`` for spans settled by that."""
    kinds = {"anchor": pa.int64(), "least": pa.int32(), "most": pa.int32(), "group": pa.int64(), "around": pa.int64(), "n": pa.int64(), "start": pa.int64(), "end": pa.int64()}

    def table(rows: pa.RecordBatch, values: dict[str, np.ndarray]) -> pa.RecordBatch:
        row = pa.array(values["row"])
        columns = {k: pa.array(values[k], kind) if k in values else pa.nulls(len(row), kind) for k, kind in kinds.items()}
        return pa.RecordBatch.from_pydict({"id": rows["id"].take(row), "copy": rows["copy"].take(row)} | columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_table(b"", ascii_lower=False)[1]
        for rows, data, offsets in text_chunks(batches, "text"):
            found = sample_anchors(data, offsets, length, values)
            one, n, settled = merge_equal(found, length)
            yield table(rows, {k: v[one] for k, v in found.items()} | {"n": n})
            yield table(rows, settled)

    return docs.mapInArrow(run, "id long, copy long, anchor long, least int, most int, group long, around long, n long, start long, end long")


def _surroundings(docs: DataFrame, tuples: DataFrame, length: int) -> DataFrame:
    """Give each tuple the bytes left of its anchor, in reverse, and right of what its group shares."""
    reach = _reach(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, found = (batch["text"][i].as_py() or "").encode(), batch["found"][i].values
                at, least, most = (found.field(k).to_numpy() for k in ("anchor", "least", "most"))
                yield pa.RecordBatch.from_pydict(
                    {k: found.field(k) for k in ("group", "n", "anchor", "least", "most")}
                    | {"id": pa.repeat(batch["id"][i], len(at)), "copy": pa.repeat(batch["copy"][i], len(at))}
                    | {
                        "before": pa.array([text[a - m : a][::-1] for a, m in zip(at, most)], pa.binary()),
                        "after": pa.array([text[a + length - reach + 1 : a + length - m] for a, m in zip(at, least)], pa.binary()),
                    }
                )

    listed = tuples.groupBy("id", "copy").agg(F.collect_list(F.struct("group", "n", "anchor", "least", "most")).alias("found"))
    kind = "group long, n long, anchor long, least int, most int, id long, copy long, before binary, after binary"
    return docs.join(listed.hint("shuffle_hash"), ["id", "copy"]).select("id", "copy", "text", "found").mapInArrow(run, kind)


def _padded(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(x.ljust(width, b"\0") for x in column.to_pylist()), np.uint8).reshape(-1, width)


def induce_repeats(group: np.ndarray, before: np.ndarray, after: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which windows of each tuple are repeats, as booleans by tuple and bytes left of the anchor.

    Tuples come sorted by group and ``after``. One step to the left at a time, tuples stay
    together while they share the bytes passed; two of them that are neighbours share a
    prefix as long as the least of the shared prefixes between them in the first order.
    """
    rows, width = after.shape
    repeat = np.zeros((rows, width + 1), bool)
    differ = after[1:] != after[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    minima = [np.append(width, shared).astype(np.int32)]
    while 1 << len(minima) <= rows:
        span = 1 << (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-span], minima[-1][span:]))
    table = np.zeros((len(minima), rows), np.int32)
    for k, m in enumerate(minima):
        table[k, : len(m)] = m
    order, label = np.arange(rows), np.cumsum(np.append(0, group[1:] != group[:-1]))
    for step in range(width + 1):
        ready = least[order] <= step
        at, of = order[ready], label[ready]
        left, right = at[:-1], at[1:]
        level = np.frexp(np.maximum(right - left, 1))[1] - 1
        prefix = np.minimum(table[level, np.minimum(left + 1, rows - 1)], table[level, right - (1 << level) + 1])
        same = (of[1:] == of[:-1]) & (prefix >= width - step)
        repeat[left[same], step] = repeat[right[same], step] = True
        order, label = order[most[order] > step], label[most[order] > step]
        if step == width or not len(order):
            break
        key = label * 256 + before[order, step]
        by = np.argsort(key, kind="stable")
        order, key = order[by], key[by]
        new = np.append(True, key[1:] != key[:-1])
        several = ~(new & np.append(new[1:], True))
        order, label = order[several], np.cumsum(new)[several]
    return repeat


def _induce(tuples: DataFrame, length: int) -> DataFrame:
    """Spans of repeats within groups that fit a task, from tuples with their surroundings."""
    width = _reach(length) - 1

    def spans(table: pa.Table) -> pa.RecordBatch:
        least, most, anchor = (table[k].to_numpy().astype(np.int64) for k in ("least", "most", "anchor"))
        repeat = induce_repeats(table["group"].to_numpy(), _padded(table["before"], width), _padded(table["after"], width), least, most)
        repeat[table["n"].to_numpy() > 1] = False  # whole copies are settled already
        edge = np.diff(np.pad(repeat, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        return pa.RecordBatch.from_pydict(
            {k: table[k].combine_chunks().take(pa.array(row)) for k in ("id", "copy")}
            | {"start": pa.array(anchor[row] - high + 1), "end": pa.array(anchor[row] - low + length)}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= GROUP_ROWS:
                table = pa.Table.from_batches(held)
                group = table["group"].to_numpy()
                cut = int(np.searchsorted(group, group[-1]))  # the last group may go on
                if cut:
                    yield spans(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield spans(pa.Table.from_batches(held))

    ready = tuples.repartition("group").sortWithinPartitions("group", "after")
    return ready.mapInArrow(run, "id long, copy long, start long, end long")


def _count_windows(tuples: DataFrame, length: int) -> DataFrame:
    """The same spans for groups of any size, from counts of the hashes of all windows."""
    width = _reach(length) - 1
    left, right = F.expr("substring(before, 1, step)"), F.expr(f"substring(after, 1, {width} - step)")
    windows = tuples.select("*", F.explode(F.sequence("least", "most")).alias("step")).select(
        "id", "copy", "n", "anchor", "step", F.xxhash64("group", "step", left, right).alias("a"), F.hash(right, left).alias("b")
    )
    many = windows.groupBy("a", "b").agg(F.sum("n").alias("times")).where("times > 1")
    start = F.col("anchor") - F.col("step")
    return windows.where("n = 1").join(many, ["a", "b"], "left_semi").select("id", "copy", start.alias("start"), (start + length).alias("end"))


def find_repeats(docs: DataFrame, space: Workspace, length: int) -> DataFrame:
    """``id, copy, spans``: the repeated byte ranges of each text that has any; they may overlap."""
    sample = space.save(_sample(docs, length), "sample")
    settled = space.save(sample.where("group is null").select("id", "copy", "start", "end"), "settled")
    anchors = sample.where("group is not null").drop("start", "end")
    several = anchors.groupBy("group").agg(F.count("*").alias("rows")).where("rows > 1").select("group")
    shared = space.save(anchors.join(several, "group", "left_semi"), "shared")
    space.drop("sample")
    tuples = space.save(
        shared.groupBy("group", "around").agg(F.sum("n").alias("n"), F.min(F.struct("id", "copy", "anchor", "least", "most")).alias("one")).select("group", "around", "n", "one.*"),
        "tuples",
    )
    copies = shared.where("n = 1").join(tuples.where("n > 1").select("group", "around"), ["group", "around"], "left_semi").select(
        "id", "copy", (F.col("anchor") - F.col("most")).alias("start"), (F.col("anchor") - F.col("least") + length).alias("end")
    )
    sizes = tuples.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    open_tuples = space.save(_surroundings(docs, tuples.drop("around").join(sizes.select("group"), "group", "left_semi"), length), "open")
    large = sizes.where(F.col("size") > GROUP_ROWS).select("group")
    spans = copies.union(settled).union(_induce(open_tuples.join(large, "group", "left_anti"), length)).union(
        _count_windows(open_tuples.join(large, "group", "left_semi"), length)
    )
    return space.save(spans.groupBy("id", "copy").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")


def _cut(text: pa.Array, spans: pa.Array, characters: bool) -> pa.Array:
    """Take spans out of texts; with ``characters``, one that a span covers in part stays."""
    out = []
    for t, found in zip(text, spans):
        data, kept, upto, runs = (t.as_py() or "").encode(), [], 0, 0
        if found.is_valid:
            start, end = (found.values.field(k).to_numpy() for k in ("start", "end"))
            by = np.argsort(start, kind="stable")
            reach = np.maximum.accumulate(end[by])
            new = np.append(True, start[by][1:] > reach[:-1])
            for a, b in zip(start[by][new].tolist(), reach[np.append(new[1:], True)].tolist()):
                while characters and a < b and data[a] & 0xC0 == 0x80:
                    a += 1
                while characters and a < b < len(data) and data[b] & 0xC0 == 0x80:
                    b -= 1
                kept.append(data[upto:a])
                upto, runs = b, runs + 1
        kept.append(data[upto:])
        rest = b"".join(kept)
        out.append({"kept": rest, "n_bytes": len(data), "n_removed": len(data) - len(rest), "n_spans": runs})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400, characters: bool = False) -> DataFrame:
    """Return ``row`` (a struct of all columns of ``docs``) and what is left of each text.

    ``kept`` holds the remaining bytes, ``n_bytes`` the text's size, ``n_removed`` the bytes
    gone and ``n_spans`` the runs they made. ``length`` is a multiple of 4 and at least 128.
    With ``characters``, only whole characters go, so that ``kept`` is valid UTF-8.
    """
    if length % 4 or length < 4 * SEED_BYTES:
        raise ValueError(f"length must be a multiple of 4 and at least {4 * SEED_BYTES}: {length}")
    space = Workspace(docs.sparkSession, "repeated-text")
    number = F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(-1))
    keyed = docs.select(number.alias("id"), F.xxhash64(F.col(f"`{text_column}`")).alias("copy"), F.col(f"`{text_column}`").alias("text"), F.struct("*").alias("row"))
    spans = find_repeats(keyed.select("id", "copy", "text"), space, length)
    cut = F.arrow_udf(lambda text, found: _cut(text, found, characters), "struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    joined = keyed.drop("text").join(spans.hint("shuffle_hash"), ["id", "copy"], "left")
    return joined.withColumn("cut", cut(F.col(f"row.`{text_column}`"), "spans")).select("row", "cut.*")


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once.

    ``text`` is the remaining text; where a cut went through a character, U+FFFD stands for its rest.
    """
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)
