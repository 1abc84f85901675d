"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before it kept, and the folder of input tables, and returns documents with the same columns;
the last one returns the place of every document in the training sequences.

Document ids may repeat or be null. So the first step gives every row a key of its own, which
is saved with its result, and the later ones tell rows apart by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.decontamination import find_leaks
from surfrank.llm.near_dedup import near_duplicates
from surfrank.llm.packing import pack_documents
from surfrank.llm.quality import fit_quality, quality_score
from surfrank.llm.repeated_text import remove_repeats
from surfrank.llm.tokens import vocabulary_path
from surfrank.session import Workspace

#: A passage of some 45 words; shorter repeats are left alone.
REPEATED_BYTES = 256
#: The column with the key of a row.
ROW = "row_key"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on all labels, rejects; give the others a key."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(spark, F.col("text"), model) >= 0.5).withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id: five-word shingles, similarity 0.8."""
    groups = near_duplicates(docs, id_column=ROW).select(F.col("id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = docs.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(f"first.{ROW}").hint("shuffle_hash"), ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of the texts that occur more than once in the corpus."""
    left = remove_repeats(docs, id_column=ROW, length=REPEATED_BYTES, characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length(text).cast("long")).otherwise(F.col("row.n_chars"))}
    return left.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=ROW)
    return docs.join(leaks.select(F.col("id").alias(ROW)).distinct().hint("shuffle_hash"), ROW, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences of 1,024 tokens."""
    return pack_documents(docs, vocabulary_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("repeated_text", cut_repeated_passages),
    ("decontamination", drop_leaked_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read back."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, sf_dir), name)
    return docs
