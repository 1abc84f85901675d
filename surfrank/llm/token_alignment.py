"""Which tokens of one tokenizer stand for the same bytes as those of another, and how often.

A text is encoded by a byte-level vocabulary (A) and by a piece model (B). Where tokens of both
end at the same byte, the text falls into *groups* that cover the same bytes on both sides. Two
tokens are *linked* where their bytes overlap.

Long texts are cut into ranges that tasks align on their own. A range owns the tokens that end
inside it. What comes before the first common end is its open *head*, what comes after the last
one its open *tail*, and the groups between are closed. Such fragments compose: the tail of one
and the head of the next make one group. As this is associative, a text of any length is put
together in a tree of tasks. Encoding a range on its own gives the tokens of the whole text,
because each is encoded from a single space before it to one after it, which no token spans.

How often an id pair is linked in the corpus is counted from one sum per block of texts. The
counts go back to the blocks in the same way, so no common pair gathers its occurrences in a task.

A null or empty text has no tokens, nor has one with U+2581, which the piece model can't tell
from a space. Rows with a null or repeated id are separate texts; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.tokens import encoder, read_vocabulary, vocabulary_path
from surfrank.session import Workspace

PIECES = "piece_bpe_32k.model"
#: Characters of a range; longer texts are cut.
RANGE_CHARS = 32_768
#: Characters whose links are summed up together.
BLOCK_CHARS = 1_000_000
#: Fragments that one task composes.
FAN_IN = 16

_OPEN = "head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>, has_cut boolean, groups string, seams array<long>"
_FRAGMENT = f"key long, part int, parts int, n_groups long, {_OPEN}"
_RANGE = f"id long, block long, place int, n_a long, n_b long, n_links long, groups_sha256 string, {_FRAGMENT}, pairs array<long>, times array<long>, uses binary, n_uses int"


class Vocabularies:
    """Both tokenizers, the length in bytes of each token, and ids as text."""

    def __init__(self, bytes_vocabulary: str, piece_model: bytes):
        self.encode_a = encoder(bytes_vocabulary).encode_ordinary
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a, b = encoder(bytes_vocabulary), self.pieces
        known = {i: len(token) for token, i in a._mergeable_ranks.items()}
        self.length_a = np.array([known.get(i, 0) for i in range(max(known) + 1)])
        self.length_b = np.array([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in range(len(b))])
        size = max(len(self.length_a), len(self.length_b))
        # All A ids, then all B ids: each before another id of its side, and at the side's end.
        self.text = [f"{i}{end}" for side in (",|", ",;") for i in range(size) for end in side]
        self.side = size

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return np.array(self.encode_a(" " + text), np.int64), np.array(self.pieces.encode(text, num_threads=1), np.int64)

    def pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ends of both sides over the same bytes, where links end, and the id pair of each link."""
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends = _merged(ends_a, ends_b)
        ends = ends[np.append(ends[:-1] != ends[1:], True)[: len(ends)]]
        return ends_a, ends_b, ends, a[np.searchsorted(ends_a, ends)] * len(self.length_b) + b[np.searchsorted(ends_b, ends)]

    def one_group(self, a: list[int], b: list[int]) -> str:
        return ",".join(map(str, a)) + "|" + ",".join(map(str, b)) + ";"


def _merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Both rising sequences as one; a stable sort merges them in one pass."""
    return np.sort(np.concatenate([one, other]), kind="stable")


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """What two strictly rising sequences share."""
    both = _merged(one, other)
    return both[1:][both[1:] == both[:-1]]


@lru_cache(maxsize=1)
def vocabularies(bytes_vocabulary: str, piece_model: bytes) -> Vocabularies:
    """The tokenizers, built once in each worker."""
    return Vocabularies(bytes_vocabulary, piece_model)


def cut_ranges(text: str, size: int) -> list[tuple[str, int, int]]:
    """Ranges of a text: what to encode, and between which of its bytes the owned tokens end.

    A range has about ``size`` characters, or more where there is no single space to cut at.
    """
    line, found, start = " " + text, [], 0

    def cut_at(i: int) -> bool:
        return i in (0, len(line)) or line[i] == " " and i + 1 < len(line) and not line[i - 1].isspace() and not line[i + 1].isspace()

    while start < len(line):
        first = start
        while not cut_at(first):
            first -= 1
        stop = last = inside = min(start + size, len(line))
        while not cut_at(last):
            last += 1
        while inside > start and not cut_at(inside):
            inside -= 1
        if inside == start:
            stop = last
        skipped = len(line[first:start].encode())
        found.append((line[first + 1 : last], skipped, skipped + len(line[start:stop].encode())))
        start = stop
    return found


def _ranges(docs: DataFrame, size: int) -> DataFrame:
    """``id, key, part, parts, text, low, high`` of all texts; long ones are cut and dealt out."""
    schema = "id long, key long, part int, parts int, text string, low long, high long"
    usable = "length(text) > 0 and instr(text, '▁') = 0"
    rows = docs.withColumn("key", 2 * F.monotonically_increasing_id()).withColumn("text", F.expr(f"if({usable}, text, '')"))
    short = rows.where(F.length("text") <= size).selectExpr("id", "key", "0 as part", "1 as parts", "text", "0L as low", "-1L as high")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, key, text in zip(batch["id"].to_pylist(), batch["key"].to_pylist(), batch["text"]):
                found = cut_ranges(text.as_py(), size)
                rows = [{"id": i, "key": key + 1, "part": n, "parts": len(found), "text": t, "low": low, "high": high} for n, (t, low, high) in enumerate(found)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", pa.int64()), ("key", pa.int64()), ("part", pa.int32()), ("parts", pa.int32()), ("text", pa.string()), ("low", pa.int64()), ("high", pa.int64())]))

    long = rows.where(F.length("text") > size).select("id", "key", "text").mapInArrow(cut, schema)
    return short.union(long.repartition("key", "part"))


def _open_ends(v: Vocabularies, row: dict, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep the tokens a range owns, put its open ends in ``row`` and return those of closed groups."""
    ends_a, ends_b = np.cumsum(v.length_a[a]), np.cumsum(v.length_b[b])
    own_a, own_b = (ends_a > row["low"]) & (ends_a <= row["high"]), (ends_b > row["low"]) & (ends_b <= row["high"])
    a, b, ends_a, ends_b = a[own_a], b[own_b], ends_a[own_a], ends_b[own_b]
    row |= {"n_a": len(a), "n_b": len(b)}
    cuts = _common(ends_a, ends_b)
    row["has_cut"] = bool(len(cuts)) or row["part"] == 0
    first = 0 if row["part"] == 0 else cuts[0] if len(cuts) else 0
    last = cuts[-1] if len(cuts) else 0
    for side, ids, ends in (("a", a, ends_a), ("b", b, ends_b)):
        low, high = np.searchsorted(ends, [first, last], "right")
        row |= {f"head_{side}": ids[:low].tolist(), f"tail_{side}": ids[high:].tolist()}
        a, b = (ids[low:high], b) if side == "a" else (a, ids[low:high])
    return a, b


def _align_block(v: Vocabularies, rows: list[dict]) -> list[dict]:
    """Groups and links of a block of ranges, taken as one line of bytes; its sums are in the first row."""
    sides = []
    for row, (a, b) in zip(rows, [v.encode(r.pop("text")) if r["text"] else (np.zeros(0, np.int64),) * 2 for r in rows]):
        row |= {"n_a": len(a), "n_b": len(b), "has_cut": True, "seams": []}
        sides.append((a, b) if row["parts"] == 1 else _open_ends(v, row, a, b))
    a, b = (np.concatenate(side) for side in zip(*sides))
    if v.length_a[a].sum() != v.length_b[b].sum():
        raise ValueError("the tokenizers change a text in different ways")
    ends_a, ends_b, ends, links = v.pairs(a, b)
    cuts = _common(ends_a, ends_b)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    # Tokens in written order: the A ids of a group, then its B ids.
    place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
    written = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[np.searchsorted(ends_a, cuts)] = last_b[np.searchsorted(ends_b, cuts)] = True
    written[place_a], written[place_b] = 2 * a + last_a, 2 * (b + v.side) + last_b
    at = 0
    stops = np.cumsum([v.length_a[x].sum() for x, _ in sides])
    for row, (x, y), low, high in zip(rows, sides, np.append(0, stops), stops):
        part = "".join([v.text[i] for i in written[at : at + len(x) + len(y)].tolist()])
        at += len(x) + len(y)
        row["n_groups"] = int(np.searchsorted(cuts, high, "right") - np.searchsorted(cuts, low, "right"))
        row["groups"] = part if row["parts"] > 1 else None
        row["groups_sha256"] = None if row["parts"] > 1 else hashlib.sha256(part[:-1].encode()).hexdigest() if part else ""
    of = np.searchsorted(stops, ends)
    row_links = np.bincount(of, minlength=len(rows))
    pairs, slot = np.unique(links, return_inverse=True)
    # Only rows with links are numbered, so steps between uses stay small.
    uses, times = np.unique((np.cumsum(row_links > 0) - 1)[of] * len(pairs) + slot, return_counts=True)
    packed = np.concatenate([np.diff(uses, prepend=0), times]).astype("<u4").view(np.uint8).reshape(-1, 4).T
    for place, row in enumerate(rows):
        row |= {"place": place, "n_links": int(row_links[place]), "pairs": None, "times": None, "uses": None, "n_uses": None}
    rows[0] |= {"pairs": pairs, "times": np.bincount(slot, minlength=len(pairs)), "uses": pa.compress(packed.tobytes(), "zstd", asbytes=True), "n_uses": len(uses)}
    return rows


def _block_sums(rows: pa.Table, slots: pa.Table) -> pa.Table:
    """What the links of each range add up to, from a block's packed uses and the counts of its pairs."""
    total, best = np.zeros(len(slots), np.int64), np.zeros(len(slots), np.int64)
    at = slots["slot"].to_numpy()
    total[at], best[at] = slots["total"].to_numpy(), slots["best"].to_numpy()
    first = rows.filter(rows["uses"].is_valid()).to_pylist()[0]
    planes = np.frombuffer(pa.decompress(first["uses"], first["n_uses"] * 8, "zstd", asbytes=True), np.uint8).reshape(4, -1)
    steps, times = np.split(np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64), 2)
    row, slot = np.divmod(np.cumsum(steps), max(len(slots), 1))
    place, linked = rows["place"].to_numpy(), rows["n_links"].to_numpy() > 0
    bounds = np.searchsorted(row, np.arange(linked.sum() + 1))
    result = {"key": rows["key"]}
    for name, value in (("n_best", best), ("count_sum", total)):
        sums = np.zeros(rows.num_rows, np.int64)
        sums[np.flatnonzero(linked)[np.argsort(place[linked])]] = np.diff(np.append(0, np.cumsum(times * value[slot]))[bounds])
        result[name] = sums
    return pa.table(result)


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(f.name) for r in rows], f.type) for f in schema], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, types[kind]) for name, kind in (f.split() for f in ddl.split(", "))])


def compose(left: dict, right: dict, v: Vocabularies) -> dict:
    """The fragment of two neighbouring ranges; links of a group closed between them go to ``seams``."""
    joined = {side: [*left[f"tail_{side}"], *right[f"head_{side}"]] for side in "ab"}
    both = {"n_groups": left["n_groups"] + right["n_groups"], "seams": [*left["seams"], *right["seams"]], "has_cut": left["has_cut"] or right["has_cut"]}
    if not right["has_cut"]:
        return left | both | {f"tail_{s}": joined[s] + list(right[f"tail_{s}"]) for s in "ab"}
    ends = {f"tail_{s}": right[f"tail_{s}"] for s in "ab"}
    if not left["has_cut"]:
        return left | both | ends | {"groups": right["groups"]} | {f"head_{s}": [*left[f"head_{s}"], *joined[s]] for s in "ab"}
    group = ""
    if joined["a"]:
        group = v.one_group(joined["a"], joined["b"])
        both["n_groups"] += 1
        both["seams"] += v.pairs(np.array(joined["a"]), np.array(joined["b"]))[3].tolist()
    return left | both | ends | {"groups": left["groups"] + group + right["groups"]}


def _compose_all(space: Workspace, parts: DataFrame, arguments: tuple) -> DataFrame:
    """One fragment for each long text, composed by neighbouring ranges in rounds."""
    schema = _arrow(_FRAGMENT)

    def run(table: pa.Table) -> pa.Table:
        v = vocabularies(*arguments)
        fragments = sorted(table.to_pylist(), key=lambda r: r["part"])
        whole = fragments[0]
        for following in fragments[1:]:
            whole = compose(whole, following, v)
        whole |= {"part": whole["part"] // FAN_IN, "parts": -(-whole["parts"] // FAN_IN)}
        return pa.Table.from_batches([_batch([whole], schema)])

    most, step = parts.agg(F.max("parts")).first()[0] or 0, 0
    while most > 1:
        parts = space.save(parts.groupBy("key", F.expr(f"part div {FAN_IN}")).applyInArrow(run, _FRAGMENT), f"composed{step}")
        most, step = -(-most // FAN_IN), step + 1
    return parts


def align_tokens(
    docs: DataFrame, vocabulary: str, piece_model: str, *, id_column: str = "doc_id", text_column: str = "text",
    range_chars: int = RANGE_CHARS, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Align the tokens of every text under both tokenizers.

    Returns ``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. The count of
    an id pair is the number of links in all texts that hold it. ``count_sum`` adds up the counts
    of a text's links; ``n_best`` is the number of links whose count is the highest of their B id.
    The digest is that of the groups as text: ``a1,a2|b1;a3|b2,b3``, or empty without tokens.
    """
    space = Workspace(docs.sparkSession, "token-alignment")
    with open(piece_model, "rb") as f:
        arguments = read_vocabulary(vocabulary), f.read()
    schema, size_b = _arrow(_RANGE), len(sentencepiece.SentencePieceProcessor(model_proto=arguments[1]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, rows, held, number = vocabularies(*arguments), [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for values in zip(*(batch[c] for c in batch.schema.names)):
                rows.append({c: x.as_py() for c, x in zip(batch.schema.names, values)} | {"block": number})
                held += len(rows[-1]["text"])
                if held >= block_chars:
                    yield _batch(_align_block(v, rows), schema)
                    rows, held, number = [], 0, number + 1
        if rows:
            yield _batch(_align_block(v, rows), schema)

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ranges = space.save(_ranges(source, range_chars).mapInArrow(align, _RANGE), "ranges")
    whole = _compose_all(space, ranges.where("parts > 1").select([f.split()[0] for f in _FRAGMENT.split(", ")]), arguments)

    block_pairs = ranges.where("pairs is not null").selectExpr("block", "posexplode(arrays_zip(pairs, times)) as (slot, use)").selectExpr("block as of_block", "slot", "use.pairs as pair", "use.times")
    seams = whole.selectExpr("key", "explode(seams) as pair").groupBy("key", "pair").agg(F.count("*").alias("times"))
    totals = block_pairs.select("pair", "times").union(seams.select("pair", "times")).groupBy("pair").agg(F.sum("times").alias("total"))
    counts = space.save(totals.withColumn("best", F.expr(f"total = max(total) over (partition by pair % {size_b})")), "counts")

    slots = block_pairs.join(counts, "pair").select("of_block", "slot", "total", F.col("best").cast("long").alias("best"))
    sums = ranges.select("block", "key", "place", "n_links", "uses", "n_uses").groupBy("block").cogroup(slots.groupBy("of_block")).applyInArrow(_block_sums, "key long, n_best long, count_sum long")
    seam_sums = seams.join(counts, "pair").selectExpr("key", "if(best, times, 0L) as n_best", "times * total as count_sum")

    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    found = [
        ranges.withColumn("n_groups", F.expr("if(parts = 1, n_groups, 0L)")),
        whole.selectExpr("key", "n_groups", "cast(size(seams) as long) as n_links", "sha2(left(groups, length(groups) - 1), 256) as groups_sha256"),
        sums, seam_sums,
    ]
    nothing = {"id": F.lit(None).cast("long"), "groups_sha256": F.lit(None).cast("string")} | {c: F.lit(0).cast("long") for c in columns}
    parts = [x.select("key", *[x[c] if c in x.columns else value.alias(c) for c, value in nothing.items()]) for x in found]
    together = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    return together.groupBy("key").agg(F.max("id").alias("id"), *[F.sum(c).alias(c) for c in columns], F.max("groups_sha256").alias("groups_sha256")).drop("key")


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of every document under the byte-level and the piece vocabulary."""
    piece_model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_path(), piece_model).withColumnRenamed("id", "doc_id")
