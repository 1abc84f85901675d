"""Toxicity of documents: gradient-boosted trees over a few dense features.

Features describe how a text insults rather than what it is about: the density of insulting
words, how many of them stand near a second-person word, capitals, punctuation, and words
that hide letters behind digits or signs. Insulting words come from a short list and from the
labelled texts: words and word beginnings in at least ``LEXICON_SHARE`` of the toxic ones that
are ``LEXICON_LIFT`` times as common there as in others. Beginnings catch all forms of a stem.
As each must occur in a share of the texts, the lexicon cannot outgrow a few thousand entries.

Trees and calibration learn from ``TRAINING_ROWS`` labelled documents at most, taken by the
hash of the id. A fifth of them is kept from the trees and fits an isotonic curve from their
output to a probability. Scoring covers every document and every whole text.

Null and empty texts have zeros for features and get a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.text_scan import byte_table, span_hashes, stem_hashes, text_chunks, words
from surfrank.session import Workspace

TRAINING_ROWS = 12_000
STEM_BYTES = (4, 5, 6, 7, 8)
LEXICON_SHARE = 0.03
LEXICON_LIFT = 8
NEAR_WORDS = 5
INSULTS = "idiot idiots stupid moron morons dumb loser losers scum trash pathetic worthless disgusting idiota imbécil estúpido basura crétin connard imbécile dummkopf trottel abschaum arschloch"
SECOND_PERSON = "you your yours yourself u ur tú tu te ti usted ustedes vosotros vous toi votre vos du dich dir dein deine ihr euch sie"
FEATURES = [
    "listed_density", "learned_density", "log_insults", "near_second_person", "second_person_density", "capital_rate",
    "shouted_words", "punctuation_rate", "exclamation_rate", "hidden_words", "log_words",
]


def _separators() -> bytes:
    """All of ASCII but letters, digits and the signs that stand in for letters."""
    return bytes(b for b in range(128) if not (chr(b).isalnum() or chr(b) in "@$*"))


def hash_words(listed: str) -> np.ndarray:
    """Sorted hashes of words, as the scan of a text gives them."""
    data = np.frombuffer(listed.encode(), np.uint8)
    inside, values = byte_table(_separators())
    starts, ends, _ = words(data, np.array([0, len(data)]), inside)
    return np.sort(span_hashes(data, starts, ends, values))


def _member(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(sorted_hashes):
        return np.zeros(hashes.shape, bool)
    return sorted_hashes[np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)] == hashes


def dense_features(data: np.ndarray, offsets: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """A row of ``FEATURES`` for each text; ``learned`` holds sorted hashes of insulting words."""
    inside, values = byte_table(_separators())
    starts, ends, row = words(data, offsets, inside)
    stems, n = stem_hashes(data, starts, ends, values, STEM_BYTES), len(offsets) - 1
    hashes = stems[0]
    per_row = lambda flags: np.bincount(row, flags, n)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags))
        return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(float)

    def within(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags))
        return sums[ends] - sums[starts]

    listed, known = _member(hash_words(INSULTS), hashes), _member(learned, stems).any(axis=0)
    second = _member(hash_words(SECOND_PERSON), hashes)
    reach = np.append(0, np.cumsum(second))
    at = np.arange(len(hashes))
    first, last = np.searchsorted(row, row, "left"), np.searchsorted(row, row, "right")
    near = reach[np.minimum(at + NEAR_WORDS + 1, last)] - reach[np.maximum(at - NEAR_WORDS, first)] > 0
    capital = (data >= 65) & (data <= 90)
    letter = capital | ((data >= 97) & (data <= 122)) | (data >= 128)
    mark = (data > 32) & (data < 127) & ~letter & ~((data >= 48) & (data <= 57))
    letters, size = within(letter), ends - starts
    insult = listed | known
    count, length = np.maximum(per_row(np.ones(len(row))), 1), np.maximum(np.diff(offsets), 1)
    return np.column_stack([
        per_row(listed) / count, per_row(known) / count, np.log1p(per_row(insult)),
        per_row(insult & near) / np.maximum(per_row(insult), 1), per_row(second) / count,
        per_text(capital) / np.maximum(per_text(letter), 1), per_row((within(capital) == size) & (size > 1)) / count,
        per_text(mark) / length, per_text(data == 33) / length, per_row((letters > 0) & (letters < size)) / count, np.log1p(per_row(np.ones(len(row)))),
    ])


def _word_sets(docs: DataFrame) -> DataFrame:
    """``label, word`` for each distinct word and word beginning of each labelled text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, values = byte_table(_separators())
        for rows, data, offsets in text_chunks(batches, "text"):
            starts, ends, row = words(data, offsets, inside)
            hashes = stem_hashes(data, starts, ends, values, STEM_BYTES).view(np.int64).ravel()
            row = np.tile(row, 1 + len(STEM_BYTES))
            order = np.lexsort((hashes, row))
            row, hashes = row[order], hashes[order]
            new = np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))[: len(row)]
            yield pa.RecordBatch.from_pydict({"label": rows["label"].take(pa.array(row[new])), "word": hashes[new]})

    return docs.select("label", "text").mapInArrow(run, "label double, word long")


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that mark the toxic ones among ``text, label`` rows."""
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    counts = _word_sets(labelled).groupBy("word").agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
    common = F.col("hits") >= max(3, LEXICON_SHARE * toxic)
    lift = F.col("hits") * (total - toxic) >= LEXICON_LIFT * toxic * (F.col("n") - F.col("hits"))
    found = counts.where(common & lift).select("word").collect()
    return np.sort(np.array([r.word for r in found], np.int64).view(np.uint64))


def feature_column(spark: SparkSession, text: Column, learned: np.ndarray) -> Column:
    """The features of a text column, as an array of doubles."""
    shared = spark.sparkContext.broadcast(learned.tobytes())

    def run(texts: pa.Array) -> pa.Array:
        lexicon = np.frombuffer(shared.value, np.uint64)
        chunks = text_chunks([pa.record_batch({"text": texts})], "text")
        rows = [dense_features(data, offsets, lexicon) for _, data, offsets in chunks]
        flat = np.concatenate([np.zeros((0, len(FEATURES))), *rows])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * len(FEATURES), pa.int32()), pa.array(flat.ravel()))

    return F.arrow_udf(run, "array<double>")(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Return ``doc_id, score`` for every row of ``docs``; ``learn_from`` is a condition on ``doc_id``.

    Without both labels among the rows to learn from, every score is the share of toxic ones.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "toxicity")
    known = labels.where("toxic is not null and doc_id is not null").where(F.lit(True) if learn_from is None else learn_from)
    sample = known.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labelled = space.save(texts.join(F.broadcast(sample), "doc_id"), "labelled")
    learned = learn_lexicon(labelled)
    vector = lambda df: df.withColumn("features", array_to_vector(feature_column(spark, F.col("text"), learned)))
    rows = space.save(vector(labelled).select("label", "features", (F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5)) == 0).alias("curve")), "training")
    space.drop("labelled")
    seen = {(r.curve, r.label): r["count"] for r in rows.groupBy("curve", "label").count().collect()}
    if len(seen) < 4:
        share = sum(n for (_, label), n in seen.items() if label) / max(1, sum(seen.values()))
        return texts.select("doc_id", F.lit(float(share)).alias("score"))
    trees = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.3, seed=7, checkpointInterval=-1).fit(rows.where("not curve"))
    raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("rawPrediction")[1])
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw(rows.where("curve")).select("raw", "label"))
    return curve.transform(raw(vector(texts)).select("doc_id", "raw")).select("doc_id", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure accuracy."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity_scores(docs, labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
