"""The job over stored documents, with a passage cut within a character. Texts are made up for the test."""

import hashlib

from surfrank.llm.repeated_text import repeated_text


def test_remaining_text_is_valid_where_a_character_is_cut(spark, tmp_path):
    shared = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(150))
    # Both characters begin with the same two bytes, so the repeat ends within them.
    texts = ["one " + shared + "企 end", "two " + shared + "伂 last", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in repeated_text(spark, str(tmp_path)).collect()}
    kept = b"one"[:3] + "企".encode()[2:] + b" end"
    assert rows[0]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert rows[0]["text"] == "one� end" and rows[0]["n_removed"] == 1 + 450 + 2
    assert rows[2]["text"] == "" and rows[2]["n_removed"] == 0
