"""Vectorised scans over UTF-8 text columns, for use inside Arrow map tasks.

A task receives Arrow batches. ``text_chunks`` cuts them into runs of whole documents of
about a quarter of a megabyte, so that the numpy arrays over the bytes of a run stay small whatever the
batch size is; the other functions find and hash the words of such a run without a Python
loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
HASH_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a column back to back, and their bounds, one more than there are rows."""
    text = pc.fill_null(column, "").cast(pa.large_string())
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) for runs of whole rows; a null text counts as empty.

    A single text longer than a run forms a run of its own.
    """
    for batch in batches:
        data, bounds = text_bytes(batch[column])
        first, rows = 0, batch.num_rows
        while first < rows:
            last = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1
            last = min(max(last, first + 1), rows)
            yield batch.slice(first, last - first), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            first = last


def byte_table(separators: bytes, ascii_lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Tables by byte value: is it part of a word, and a random number for its hash."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    values = np.random.default_rng(20240611).integers(1, 2**63, 256, np.uint64)
    if ascii_lower:
        values[65:91] = values[97:123]
    return inside, values


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of word bytes; no word spans two texts."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    member = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = member.copy()
    starts[1:] &= ~member[:-1] | edge[1:-1]
    ends = member.copy()
    ends[:-1] &= ~member[1:] | edge[1:-1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(offsets, begin, "right") - 1


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, _U64), np.full(n, pow(_BASE, -1, 2**64), _U64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def stem_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray, stems: tuple[int, ...]) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, for ascending spans that do not overlap.

    The first row is for whole spans, the others for their first ``stems`` bytes at most.
    Prefix sums of value * base^position give every span's polynomial with one subtraction;
    multiplying by the inverse power of its start makes it independent of the position.
    """
    out = np.empty((1 + len(stems), len(starts)), _U64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + HASH_BYTES, "right")))
        part = data[base : ends[j - 1]]
        up, down = _powers(1 << max(int(len(part)).bit_length(), HASH_BYTES.bit_length()))
        sums = np.zeros(len(part) + 1, _U64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        begin, end = starts[i:j] - base, ends[i:j] - base
        for k, stop in enumerate((end, *(np.minimum(begin + n, end) for n in stems))):
            out[k, i:j] = (sums[stop] - sums[begin]) * down[begin]
        i = j
    return mix(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole span; see ``stem_hashes``."""
    return stem_hashes(data, starts, ends, values, ())[0]
