"""The whole corpus pipeline, from a table of documents to packed sequences."""

from collections import defaultdict

import corpus_pipeline
from tests.conftest import data_root


def test_documents_become_gapless_sequences(spark):
    base = f"{data_root()}/sf0.001"
    rows = corpus_pipeline.run(spark, base).collect()
    ids = {r["doc_id"] for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id").collect()}
    assert {r["doc_id"] for r in rows} < ids and len({r["doc_id"] for r in rows}) > len(ids) / 4
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_a_table_without_documents(spark, tmp_path):
    base = f"{data_root()}/sf0.001"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
