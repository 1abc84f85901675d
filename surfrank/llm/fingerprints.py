"""Fingerprints of document versions: invertible Bloom lookup sketches of their paragraphs.

A text is cut into paragraphs at line breaks and, as many texts have few of them, also between
words whose common hash falls in a fixed part of the range; so an edit changes the paragraphs
it touches and no others. Where no such place comes, as in texts that repeat one word, a cut
is made after some words all the same. The first words of a text are cut more finely, so that
short texts have several paragraphs too. Each paragraph's digest is added to three cells of a small table of
counts and sums. Subtracting one version's table from another's cancels what they share, and
*peeling* reads the digests of the rest off the cells that hold just one. If too many differ
for a table, both versions are sketched again four times larger, until peeling succeeds.

A fingerprint is the smallest table as text. Equal texts have equal fingerprints. Likeness is
the share of paragraphs that two versions have in common, out of all that either has,
counting repeated ones; two empty texts have a likeness of 1. A null text counts as empty.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.llm.text_scan import byte_table, mix, span_hashes, text_bytes, text_chunks, words

CELLS = 12
TABLES = 3
#: One in so many places between words ends a paragraph, and none is longer than so many words: the
#: first figures hold for the first 8 words of a text, the next for those up to the 32nd, the last for the rest.
OPENINGS = 8, 32
ONE_IN = 1, 3, 8
LONGEST = 1, 4, 16
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CHECK = np.uint64(0xC2B2AE3D27D4EB4F)

Digests = tuple[np.ndarray, np.ndarray]


def paragraph_digests(data: np.ndarray, offsets: np.ndarray) -> Digests:
    """(row, digest) of every paragraph; the n-th copy within a text has a digest of its own."""
    inside, values = byte_table(WHITE_SPACE, ascii_lower=False)
    starts, ends, row = words(data, offsets, inside)
    lines = np.append(0, np.cumsum(data == 10))
    number = np.arange(len(row))
    part = np.searchsorted(OPENINGS, number - np.searchsorted(row, row), "right")
    hashes = span_hashes(data, starts, ends, values)
    closes = mix(hashes + np.roll(hashes, -1) * _CHECK) % np.array(ONE_IN, np.uint64)[part] == 0
    closes[:-1] |= (lines[starts[1:]] > lines[ends[:-1]]) | (row[1:] > row[:-1])
    opens = np.append(True, closes[:-1])[: len(row)]
    closes |= (number - np.maximum.accumulate(np.where(opens, number, 0)) + 1) % np.array(LONGEST)[part] == 0
    # Paragraphs cover the text without gaps, white space included.
    inner = starts[1:][closes[:-1] & (row[1:] == row[:-1])]
    first = np.sort(np.append(inner, offsets[:-1][np.diff(offsets) > 0]))
    last = np.append(first[1:], len(data))[: len(first)]
    owner = np.searchsorted(offsets, first, "right") - 1
    digest = span_hashes(data, first, last, values)
    order = np.lexsort((digest, owner))
    owner, digest = owner[order], digest[order]
    fresh = np.append(True, (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1]))[: len(owner)]
    run = np.flatnonzero(fresh)
    copy = np.arange(len(owner)) - np.repeat(run, np.diff(np.append(run, len(owner))))
    return owner, mix(digest + copy.astype(np.uint64) * _CHECK)


class Sketches:
    """Tables of ``cells`` cells for ``rows`` texts: counts, digest sums and check sums."""

    def __init__(self, rows: int, cells: int):
        self.cells, self.part = cells, cells // TABLES
        self.count = np.zeros(rows * cells, np.int64)
        self.digests, self.checks = np.zeros(rows * cells, np.uint64), np.zeros(rows * cells, np.uint64)

    def add(self, items: Digests, sign: np.ndarray | int) -> None:
        row, digest = items
        weight = np.broadcast_to(np.asarray(sign, np.int64), row.shape)
        for k in range(TABLES):
            spot = mix(digest + np.uint64(k + self.cells)) % np.uint64(self.part)
            at = row * self.cells + k * self.part + spot.astype(np.int64)
            np.add.at(self.count, at, weight)
            np.add.at(self.digests, at, digest * weight.view(np.uint64))
            np.add.at(self.checks, at, mix(digest ^ _CHECK) * weight.view(np.uint64))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Read off what the tables hold: (row, digest, sign). Cells that resist stay filled."""
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            digest = self.digests[at] * sign.view(np.uint64)
            pure = mix(digest ^ _CHECK) == self.checks[at] * sign.view(np.uint64)
            row, digest, sign = at[pure] // self.cells, digest[pure], sign[pure]
            if not len(row):
                return tuple(map(np.concatenate, zip(*found)))
            order = np.lexsort((digest, row))
            row, digest, sign = row[order], digest[order], sign[order]
            once = np.append(True, (row[1:] != row[:-1]) | (digest[1:] != digest[:-1]))
            found.append((row[once], digest[once], sign[once]))
            self.add(found[-1][:2], -found[-1][2])

    def stuck(self) -> np.ndarray:
        """Rows whose tables are not empty."""
        filled = (self.count != 0) | (self.digests != 0) | (self.checks != 0)
        return np.flatnonzero(filled.reshape(-1, self.cells).any(axis=1))

    def as_text(self) -> list[str]:
        parts = (self.count.astype("<u2"), self.digests.astype("<u8"), self.checks.astype("<u4"))
        rows = np.concatenate([p.view(np.uint8).reshape(len(p) // self.cells, -1) for p in parts], axis=1)
        return [base64.b64encode(r.tobytes()).decode() for r in rows]


def differences(a: Digests, b: Digests, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, digest, sign) of what only ``a`` (1) or only ``b`` (-1) has, for ``rows`` pairs of texts."""
    found, cells, left = [], CELLS, np.arange(rows)
    while len(left):
        number = np.full(rows, -1)
        number[left] = np.arange(len(left))
        sketch = Sketches(len(left), cells)
        for (row, digest), sign in ((a, 1), (b, -1)):
            here = number[row] >= 0
            sketch.add((number[row][here], digest[here]), sign)
        row, digest, sign = sketch.peel()
        stuck = sketch.stuck()
        done = ~np.isin(row, stuck)
        found.append((left[row[done]], digest[done], sign[done]))
        left, cells = left[stuck], cells * 4
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def compare_versions(docs: DataFrame, id_column: str, text_column: str, others: list[str]) -> DataFrame:
    """Fingerprint each text and compare it with the texts in other columns of its row.

    Returns ``id``, ``fingerprint`` and, for each other column ``x``, its ``x_fingerprint``, the
    likeness ``near_x``, and the number of paragraphs ``gone_x`` and ``new_x`` in it.
    """
    kinds = {"fingerprint": pa.string()}
    for x in others:
        kinds |= {f"{x}_fingerprint": pa.string(), f"near_{x}": pa.float64(), f"gone_{x}": pa.int64(), f"new_{x}": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            n = rows.num_rows

            def sketched(items: Digests) -> list[str]:
                sketch = Sketches(n, CELLS)
                sketch.add(items, 1)
                return sketch.as_text()

            own = paragraph_digests(data, offsets)
            size = np.bincount(own[0], minlength=n)
            out = [rows["id"], pa.array(sketched(own))]
            for x in others:
                other = paragraph_digests(*text_bytes(rows[f"other_{x}"]))
                row, _, sign = differences(own, other, n)
                gone, new = np.bincount(row[sign > 0], minlength=n), np.bincount(row[sign < 0], minlength=n)
                union = size + new
                near = np.where(union > 0, (size - gone) / np.maximum(union, 1), 1.0)
                out += [pa.array(sketched(other)), pa.array(near), pa.array(gone), pa.array(new)]
            yield pa.RecordBatch.from_arrays(out, ["id", *kinds])

    columns = [F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")]
    source = docs.select(*columns, *(F.col(f"`{x}`").alias(f"other_{x}") for x in others))
    names = {pa.string(): "string", pa.float64(): "double", pa.int64(): "long"}
    return source.mapInArrow(run, ", ".join([f"id {source.schema['id'].dataType.simpleString()}", *(f"`{c}` {names[t]}" for c, t in kinds.items())]))
