"""Documents that contain benchmark items, found with DataFrame and SQL functions only.

Texts are compared by shingles of five words; words are runs of letters and digits in lower
case. A benchmark item leaks into a document if some stretch of the document, at most as long as the
item, has a weighted Jaccard similarity of at least 0.8 with it, where a shingle's weight is
the number of times it occurs.

1. A stretch that similar shares shingles with the item. Shared shingles on one diagonal
   (the same distance between their places in the document and in the item) belong to one
   alignment, and a best stretch starts at the first of them. So every document is scanned
   once for shingles of the benchmark, and few stretches are cut out: one as long as the
   item, and one that ends with the diagonal if an excerpt of the item may end there.
2. Equal stretches are merged, however many documents hold them, and get a SimHash
   fingerprint of 64 bits.
3. Fingerprints are split into one block more than the radius allows bits to differ, so that
   two fingerprints within the radius agree in some block. They are joined on the block and
   the length. The radius lies five standard deviations above the mean distance of texts at
   the threshold.
4. The exact similarity decides. A stretch counts up to where it is most similar, so what
   follows an excerpt does not matter.

Null or empty texts, and items of fewer than five words, match nothing. Rows that repeat an
id are searched one by one and reported once; rows with a null id are not reported. Repeated
items are found like single ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.session import Workspace

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RADIUS = 24
BROADCAST_ROWS = 1_000_000


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; an empty array for shorter texts."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    starts = lambda w: F.when(F.size(w) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1)).otherwise(F.array().cast("array<int>"))
    # The lambda binds the words once, so that they are not split again for every shingle.
    return F.transform(F.array(words), lambda w: F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS))))[0]


def fingerprint(hashes: str) -> Column:
    """SimHash of an array column: each bit is set if most of its hashes have it set."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(
            if(2 * aggregate({hashes}, 0L, (n, h) -> n + (shiftright(h, b) & 1L)) > size({hashes}), 1L, 0L), b))"""
    )


def _blocks(bits: str) -> Column:
    """The fingerprint's blocks, each with its number, as an array to join on."""
    bounds = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    parts = (F.expr(f"struct({i} as block, shiftrightunsigned({bits}, {a}) & {2 ** (b - a) - 1}L as value)") for i, (a, b) in enumerate(zip(bounds, bounds[1:])))
    return F.array(*parts)


def _similarity(a: str, b: str) -> Column:
    """The best weighted Jaccard similarity of a beginning of array ``a`` with array ``b``, and its size.

    Common occurrences are divided by all occurrences. The best beginning ends at a common one.
    """
    times = f"size(filter(slice({a}, 1, i), y -> y = element_at({a}, i))) <= size(filter({b}, y -> y = element_at({a}, i)))"
    return F.expr(
        f"""array_max(transform(filter(sequence(1, size({a})), i -> {times}),
            (i, k) -> struct((k + 1) / (i + size({b}) - k - 1) as similarity, i as size)))"""
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Return ``id, item, first_word, n_words, similarity`` for each item within each document.

    Words count from 0. Of several such stretches the most similar one is given, then the first.
    """
    space = Workspace(docs.sparkSession, "leaks")
    items = space.save(
        benchmark.select(F.col(f"`{item_column}`").alias("item"), shingles(F.col(f"`{item_text}`")).alias("wanted"))
        .where("size(wanted) > 0")
        .withColumn("length", F.size("wanted")),
        "items",
    )
    grams = space.save(items.select("length", F.posexplode("wanted").alias("place", "gram")).distinct(), "grams")
    small = grams.count() <= BROADCAST_ROWS
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(F.col(f"`{text_column}`")).alias("copy"), F.col(f"`{text_column}`").alias("text"))
    scanned = source.where("id is not null").select("id", "copy", F.posexplode(shingles(F.col("text"))).alias("at", "gram"))
    shared = scanned.join(F.broadcast(grams) if small else grams, "gram")
    starts = shared.groupBy("id", "copy", "length", (F.col("at") - F.col("place")).alias("diagonal")).agg(F.min("at").alias("at"), (F.max("at") - F.min("at") + 1).alias("span"))
    sizes = F.when(F.col("span") >= THRESHOLD * F.col("length"), F.array("length", "span")).otherwise(F.array("length"))
    sized = starts.withColumn("size", F.explode(F.array_distinct(sizes)))
    listed = sized.groupBy("id", "copy").agg(F.collect_set(F.struct("at", "length", "size")).alias("starts"))
    cut = (
        source.join(listed.hint("shuffle_hash"), ["id", "copy"])
        .select("id", shingles(F.col("text")).alias("grams"), "starts")
        .select("id", F.explode(F.expr("transform(starts, s -> struct(s.at, s.length, slice(grams, s.at + 1, s.size) as grams))")).alias("s"))
        .select("id", "s.*")
        .withColumn("stretch", F.xxhash64("grams"))
    )
    cut = space.save(cut, "stretches")
    distinct = cut.groupBy("stretch", "length").agg(F.min("grams").alias("grams")).withColumn("bits", fingerprint("grams"))
    left = distinct.withColumn("key", F.explode(_blocks("bits")))
    right = items.withColumn("item_bits", fingerprint("wanted")).withColumn("key", F.explode(_blocks("item_bits")))
    near = left.join(right, ["length", "key"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
    pairs = near.groupBy("stretch", "length", "item").agg(F.first("grams").alias("grams"), F.first("wanted").alias("wanted"))
    matches = pairs.withColumn("best", _similarity("grams", "wanted")).select("stretch", "length", "item", "best.*").where(F.col("similarity") >= THRESHOLD)
    found = cut.select("id", "at", "length", "stretch").join(matches, ["stretch", "length"])
    best = found.groupBy("id", "item").agg(F.min(F.struct((-F.col("similarity")).alias("rank"), "at", "size")).alias("best"))
    return best.select(
        "id", "item", F.col("best.at").cast("long").alias("first_word"), (F.col("best.size") + SHINGLE_WORDS - 1).alias("n_words"), (-F.col("best.rank")).alias("similarity")
    )


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that each document contains; clean documents have no row."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).withColumnsRenamed({"id": "doc_id", "item": "item_id"})
