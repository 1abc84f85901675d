"""Document quality: logistic regression over hashed word n-grams.

Each word gives four features: the word, the word with the one before it, the word's form
(how it starts and ends: letters, capitals, digits or which mark), and the form with the one
before it and whether the word repeats. Features are hashed into ``BUCKETS`` weights, and a
text's score is the sparse dot product of its feature shares with them.

The model is trained online with follow-the-regularised-leader updates, in one task that
streams ``TRAINING_ROWS`` labelled documents at most, ``EPOCHS`` times over. The sample is
taken by the hash of the id, so it does not depend on the order of rows, and its bound keeps
that task's time the same for any corpus. Scoring covers every document.

A null or empty text has no features and gets the score of the intercept. Documents without
an id or with a null label are not trained on, but are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.text_scan import byte_table, mix, span_hashes, text_chunks, words

BUCKETS = 1 << 18
TRAINING_ROWS = 12_000
EPOCHS = 3
BATCH = 16
SPREAD = 20.0
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _forms() -> np.ndarray:
    """By byte value: small letters, capitals and digits as one each, any other mark as itself."""
    form = np.arange(256)
    form[97:123] = form[128:] = 97
    form[65:91], form[48:58] = 65, 48
    return form.astype(np.uint64)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, bounds): four buckets for each word, and the bounds of each text's words."""
    inside, values = byte_table(WHITE_SPACE)
    starts, ends, row = words(data, offsets, inside)
    word, form = span_hashes(data, starts, ends, values), _forms()
    shape = form[data[starts]] | form[data[np.minimum(starts + 1, ends - 1)]] << np.uint64(8)
    shape |= form[data[ends - 1]] << np.uint64(16) | form[data[np.maximum(ends - 2, starts)]] << np.uint64(24)
    previous = np.append(False, row[1:] == row[:-1]) if len(row) else np.zeros(0, bool)
    before = lambda x: np.where(previous, np.roll(x, 1), np.uint64(0))
    same = (word == before(word)).astype(np.uint64) << np.uint64(33)
    streams = (word, word * np.uint64(3) + before(word), shape | np.uint64(1 << 32), mix(shape) + before(shape) + same)
    buckets = np.stack([mix(s + np.uint64(k)) & np.uint64(BUCKETS - 1) for k, s in enumerate(streams)], axis=1)
    return buckets.astype(np.int64), np.searchsorted(row, np.arange(len(offsets)))


def _margins(weights: np.ndarray, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Dot product of each text's feature shares with the weights, plus the intercept, which is the last weight."""
    sums = np.append(0.0, np.cumsum(weights[buckets].sum(axis=1, dtype=np.float64)))
    return weights[-1] + SPREAD * (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


class FollowTheRegularisedLeader:
    """Logistic regression with per-coordinate rates and sparse weights, after McMahan et al., 2013."""

    def __init__(self, size: int):
        self.z, self.n, self.weights = np.zeros(size), np.zeros(size), np.zeros(size)

    def update(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """Take the summed gradient of a few rows at distinct coordinates."""
        old = self.n[at]
        self.n[at] = new = old + gradient**2
        self.z[at] = z = self.z[at] + gradient - (np.sqrt(new) - np.sqrt(old)) / ALPHA * self.weights[at]
        self.weights[at] = np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(new)) / ALPHA + L2))


def train(labelled: DataFrame) -> bytes:
    """Fit the model to ``id, text, label`` rows; the result is an array of 32-bit floats.

    Without rows, all weights are 0 and every score is a half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FollowTheRegularisedLeader(BUCKETS + 1)
        for rows, data, offsets in text_chunks(batches, "text"):
            buckets, bounds = features(data, offsets)
            label = rows["label"].to_numpy()
            for i in range(0, len(label), BATCH):
                part = bounds[i : i + BATCH + 1]
                own, size = buckets[part[0] : part[-1]], np.diff(part)
                error = 1 / (1 + np.exp(-_margins(model.weights, own, part - part[0]))) - label[i : i + BATCH]
                share = np.repeat(error * SPREAD / np.maximum(size, 1), size * own.shape[1])
                at, where = np.unique(own.ravel(), return_inverse=True)
                model.update(np.append(at, BUCKETS), np.append(np.bincount(where, share, len(at)), error.sum()))
        yield pa.RecordBatch.from_pydict({"model": pa.array([model.weights.astype("<f4").tobytes()], pa.binary())})

    epochs = F.explode(F.array(*map(F.lit, range(EPOCHS)))).alias("epoch")
    stream = labelled.select("text", "label", F.xxhash64("id").alias("turn"), epochs).repartition(1).sortWithinPartitions("epoch", "turn")
    fitted = stream.select("text", "label").mapInArrow(run, "model binary").first()
    return bytes(fitted[0]) if fitted else bytes(4 * (BUCKETS + 1))


def quality_score(spark: SparkSession, text: Column, model: bytes) -> Column:
    """The probability of label 1 for each text of a column."""
    shared = spark.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        weights = np.frombuffer(shared.value, "<f4")
        chunks = text_chunks([pa.record_batch({"text": texts})], "text")
        return pa.array(np.concatenate([[], *(1 / (1 + np.exp(-_margins(weights, *features(data, offsets)))) for _, data, offsets in chunks)]))

    return F.arrow_udf(run, "double")(text)


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> bytes:
    """Train on the documents with a quality label; ``learn_from`` is a condition on ``doc_id``."""
    known = labels.where("quality is not null and doc_id is not null").where(F.lit(True) if learn_from is None else learn_from)
    sample = known.groupBy("doc_id").agg(F.min("quality").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")
    return train(rows.withColumnRenamed("doc_id", "id"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out to measure accuracy."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, labels, ~held_out)
    scored = docs.select("doc_id", quality_score(spark, F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
