"""Near-duplicate classes of documents, found with SetSketch registers.

A document's set holds the distinct shingles of its words. Its sketch has one register per
slot: every shingle emits an endless sequence of random points in time, each falling in a
random slot, and the register keeps the earliest time seen in its slot on an exponentially
spaced, truncated scale. Sketches of parts merge by taking the larger register, and two sets
agree in a register with a probability close to their Jaccard similarity.

1. Documents with equal sets are one class; only its smallest id goes on.
2. Bands of registers put similar classes into common buckets. A link at the threshold is
   missed by all bands with a probability of 5e-8.
3. In every bucket, each class is compared with its head, the member that shares most buckets
   with others: among copies with a few edits each, that is their original. Registers estimate
   the similarity by maximum likelihood; pairs more than six standard errors below the
   threshold go, and the others are confirmed on their full sets.
4. Connected components of these links settle most buckets. Where members lie in several
   components, a link between two of them may remain. A bucket of up to ``FEW`` members is
   compared pair by pair. In a larger one, each member is known by the shingles that it
   lost and gained in comparison with the head. Pairs without a common gain differ by at
   least all they gained and the difference of what they lost, so kinds of members are
   compared by these numbers alone. Others meet at their rarest common gain: the gains before
   it are differences, and a pair with too many of them has no link. The few pairs that pass
   are confirmed on their full sets, so a bucket of thousands of copies costs about one
   comparison each, while no link is lost.

A null or empty text has no shingles and is linked with nothing. Rows that repeat a document
id count as copies of it. Null ids are kept, each as a document of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.text_scan import byte_table, mix, span_hashes, text_chunks, words
from surfrank.operators.components import connected_components
from surfrank.session import Workspace

REGISTERS = 128
BAND = 4
SCALE = np.log(1.02)
HIGHEST = 4000
#: Members of a bucket that are all compared with each other, if the head leaves links open.
FEW = 16
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int, tables: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    starts, ends, row = words(data, offsets, tables[0])
    hashes = span_hashes(data, starts, ends, tables[1])
    bounds = np.searchsorted(row, np.arange(len(offsets)))
    joined = hashes[: max(0, len(hashes) - size + 1)].copy()
    for k in range(1, size):
        joined = mix(joined * np.uint64(0xD1342543DE82EF95) + hashes[k : len(hashes) - size + 1 + k])
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            h = np.sort(joined[a : b - size + 1])
            h = h[np.append(True, h[1:] != h[:-1])]
        else:
            h = np.zeros(min(b - a, 1), np.uint64)
            for x in hashes[a:b]:
                h = mix(h * np.uint64(0xA24BAED4963EE407) + x + np.uint64(b - a))
        out.append(h)
    return out


def _registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers, a row per set; empty sets have zeros."""
    sizes = np.array([len(s) for s in sets])
    first = np.full(len(sets) * REGISTERS, np.inf)
    with np.errstate(divide="ignore"):
        until = (np.log(REGISTERS) + 6) / sizes
    state = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    when = np.zeros(len(state))

    def step(at: np.ndarray) -> None:
        """The next point of each of these shingles: its slot and its time."""
        state[at] = s = mix(state[at] + np.uint64(0x9E3779B97F4A7C15))
        when[at] -= np.log(((s >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / REGISTERS

    step(np.arange(len(state)))
    active = np.arange(len(state))
    while True:
        active = active[when[active] < until[owner[active]]]
        if len(active):
            slot = (mix(state[active] ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(first, owner[active] * REGISTERS + slot, when[active])
            step(active)
            continue
        open_sets = np.isinf(first.reshape(-1, REGISTERS)).any(axis=1) & (sizes > 0)
        if not open_sets.any():
            break
        until[open_sets] *= 2
        active = np.flatnonzero(open_sets[owner])
    with np.errstate(divide="ignore"):
        levels = np.floor(HIGHEST / 2 - np.log(first) / SCALE)
    return np.clip(levels, 0, HIGHEST).astype("<u2").reshape(-1, REGISTERS)


def sketch_documents(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, two hashes of the whole set, and its registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = byte_table(WHITE_SPACE)
        for rows, data, offsets in text_chunks(batches, "text"):
            sets = _shingles(data, offsets, shingle_words, tables)
            registers = _registers(sets)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": rows.column(0),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                    "set_b": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                    "registers": pa.array([r.tobytes() for r in registers], pa.binary()),
                }
            )

    source = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return source.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, registers binary")


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = byte_table(WHITE_SPACE)
        for rows, data, offsets in text_chunks(batches, "text"):
            sets = [s.view(np.int64) for s in _shingles(data, offsets, shingle_words, tables)]
            yield pa.RecordBatch.from_pydict({"id": rows.column(0), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return docs.mapInArrow(run, "id long, shingles array<long>")


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sets with known sizes, from their registers.

    The number of registers in which one sketch is above, below or level with the other
    follows a multinomial law that depends on the similarity alone; the most likely value is
    looked up on a grid.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    level = a.shape[1] - above - below
    share = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(share / (1 - share), (1 - share) / share)
    base = np.exp(SCALE)
    law = lambda x: -np.log1p(-np.clip(x, 0, 1) * (base - 1) / base) / SCALE
    up, down = law(share - (1 - share) * grid), law((1 - share) - share * grid)
    log = lambda x: np.log(np.maximum(x, 1e-12))
    best = (above * log(up) + below * log(down) + level * log(1 - up - down)).argmax(axis=1)
    return grid[np.arange(len(grid)), best]


def _likely(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs whose registers do not rule out a similarity of ``least``, by six standard errors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, (ra, rb) = batch.select(["a", "b"]), (
                    np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("ra", "rb")
                )
                guess = estimate_similarity(ra, rb, *(batch[c].to_numpy().astype(float) for c in ("na", "nb")))
                yield ids.filter(pa.array(guess >= least - 6 * np.sqrt(least * (1 - least) / REGISTERS)))

    side = lambda x: classes.select(F.col("id").alias(x), F.col("registers").alias(f"r{x}"), F.col("n_shingles").alias(f"n{x}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b")
    return sized.where(F.least("na", "nb") >= least * F.greatest("na", "nb")).select("a", "b", "ra", "rb", "na", "nb").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets share at least ``percent`` percent of their union.
    ``component_id`` is the smallest id that links reach; ``kept`` marks that document.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "near-dedup")
    sketches = space.save(sketch_documents(docs, id_column, text_column, shingle_words), "sketches")
    same_set = ["set_a", "set_b", "n_shingles"]
    filled = sketches.where("n_shingles > 0 and id is not null")
    classes = space.save(
        filled.groupBy(*same_set).agg(F.min(F.struct("id", "registers")).alias("least")).select("least.*", *same_set), "classes"
    )
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("registers", 1 + 2 * BAND * i, 2 * BAND)) for i in range(REGISTERS // BAND)))
    rows = classes.select("id", F.explode(bands).alias("bucket"))
    several = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = space.save(rows.join(several, "bucket"), "shared")
    # The original of many copies, or the one closest to it, sits in the fullest buckets.
    central = shared.groupBy("id").agg(F.sum("n").alias("fullness"))
    heads = shared.join(central, "id").groupBy("bucket").agg(F.max(F.struct("fullness", (-F.col("id")).alias("id"))).alias("top"))
    buckets = space.save(shared.drop("n").join(heads.select("bucket", (-F.col("top.id")).alias("head")), "bucket"), "buckets")

    def compare(pairs: DataFrame, least: float, name: str) -> DataFrame:
        """``a, b``, whether they are linked, and what ``b`` lost and gained in comparison with ``a``."""
        likely = space.save(_likely(pairs, classes, least), f"{name}-likely")
        wanted = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()
        texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
        found = texts.join(wanted.hint("shuffle_hash"), "id", "left_semi")
        sets = space.save(_shingle_sets(found, shingle_words).dropDuplicates(["id"]), f"{name}-sets")
        side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"s{x}"))
        both = likely.join(side("a"), "a").join(side("b"), "b").select(
            "a", "b", F.array_except("sb", "sa").alias("gained"), F.size("sa").alias("na"), F.size("sb").alias("nb")
        )
        common = F.col("nb") - F.size("gained")
        linked = 100 * common >= percent * (F.col("na") + F.col("nb") - common)
        out = space.save(both.select("a", "b", linked.alias("linked"), (F.col("na") - common).alias("lost"), "gained", F.col("nb").alias("size")), name)
        space.drop(f"{name}-likely", f"{name}-sets")
        return out

    # A document below this similarity to a bucket's head has no link to one that is linked to the head.
    heads_only = buckets.where("id != head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    compared = compare(heads_only, max(0.0, 2 * percent / 100 - 1), "heads")
    first = compared.where("linked").select("a", "b")
    found = connected_components(spark, first)
    located = space.save(buckets.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")), "located")
    unsettled = located.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    small = located.where("id != head").join(unsettled.where(F.col("n") <= FEW), "bucket", "left_semi")
    direct = small.select("bucket", F.col("id").alias("a"), F.col("component").alias("of_a")).join(
        small.select("bucket", F.col("id").alias("b"), F.col("component").alias("of_b")), "bucket"
    ).where("a < b and of_a != of_b").select("a", "b")
    buckets = space.save(located.join(unsettled.where(F.col("n") > FEW), "bucket", "left_semi"), "large")
    members = buckets.select("head", "id", "component").distinct()
    home = members.where("id = head").select("head", F.col("component").alias("home"))
    open_heads = members.join(home, "head").where("component != home").select("head", "home").distinct()
    known = lambda rows: rows.select(F.col("a").alias("head"), F.col("b").alias("id"), "linked", "lost", "gained", "size")
    mixed = space.save(members.where("id != head").join(open_heads, "head").join(known(compared), ["head", "id"], "left"), "mixed")
    # Members far from the head were not compared with it in full. That is made up for where their bucket holds others to link with.
    placed = buckets.drop("component").join(mixed.select("head", "id", "component", "linked", "size"), ["head", "id"]).where("linked is not true")
    several = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    distant = placed.where("size is null").join(several, "bucket").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    distant = mixed.select("head", "id", "component", "home").join(known(compare(distant, 0.0, "distant")), ["head", "id"])

    def side(rows: DataFrame, x: str) -> DataFrame:
        """One side of a pair: all columns but the keys end in ``x``."""
        return rows.select(*(F.col(c).alias(c if c in ("head", "gain") else f"{c}_{x}") for c in rows.columns))

    stray, kind = "component != home", ["lost", "new", "size"]
    once = "component_x != component_y and (component_y = home_y or id_x < id_y)"
    linkable = lambda differ: f"{100 + percent} * ({differ}) <= {100 - percent} * (size_x + size_y)"
    changed = mixed.where("size is not null").unionByName(distant).drop("linked").withColumn("new", F.size("gained"))
    numbers = changed.drop("gained")
    # No gain in common: whole kinds of members are compared by their numbers, and only fitting ones are expanded.
    kinds = numbers.where(stray).select("head", *kind).distinct(), numbers.select("head", *kind).distinct()
    fitting = side(kinds[0], "x").join(side(kinds[1], "y"), "head").where(linkable("new_x + new_y + abs(lost_x - lost_y)"))
    by_size = (
        fitting.join(side(numbers.where(stray), "x"), ["head", *(f"{c}_x" for c in kind)])
        .join(side(numbers, "y"), ["head", *(f"{c}_y" for c in kind)])
        .where(once)
    )
    # A gain in common: members meet at the rarest one. All gains before it are differences, which limits its place.
    gains = space.save(changed.select(*numbers.columns, F.explode("gained").alias("gain")), "gains")
    # Gains found in one component only cannot be common to a pair that matters, so they count as differences.
    often = gains.groupBy("head", "gain").agg(F.count("*").alias("often"), F.min("component").alias("least"), F.max("component").alias("most"))
    often = often.where("least != most").select("head", "gain", "often")
    met = gains.join(often, ["head", "gain"]).groupBy(*numbers.columns).agg(F.array_sort(F.collect_set(F.struct("often", "gain"))).alias("met"))
    places = met.select("*", F.posexplode("met").alias("place", "at")).select(
        *numbers.columns, F.col("at.gain").alias("gain"), (F.col("new") - F.size("met") + F.col("place")).alias("before")
    ).where(f"100 * before <= {100 - percent} * size")
    beyond = "abs((new_x - before_x) - (new_y - before_y)) + abs(lost_x - lost_y)"
    by_gain = side(places.where(stray), "x").join(side(places, "y"), ["head", "gain"]).where(once).where(linkable(f"before_x + before_y + {beyond}"))
    pair = [F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")]
    rest = direct.union(by_size.select(*pair)).union(by_gain.select(*pair)).distinct()
    second = compare(rest, percent / 100, "rest").where("linked").select("a", "b")
    components = connected_components(spark, first.union(second))
    joined = classes.select(*same_set, "id").join(components, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    own = F.coalesce("component_id", "id")
    result = sketches.drop("registers").join(joined, same_set, "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), own).alias("component_id")
    )
    return result.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near copies of every document, by two-word shingles at a similarity of 0.8."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=2).withColumnRenamed("id", "doc_id")
