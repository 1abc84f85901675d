"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from surfrank.llm import (
    byte_files, decontamination, fingerprints, license_scan, near_dedup, packing, quality, repeated_text, token_counts, tokens, toxicity, warc,
)

SCHEMA = "doc_id long, text string, id string, row int"


def _words(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "tu", "re", "no"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, nulls, empty and long texts; columns with names the operators use."""
    shared, base = _words(120, 1), _words(150, 2)
    texts = [None, "", " \n", "one", "one two", "ñandú é", base, base, base.replace("ka", "lo", 3), _words(20, 3) + " " + shared, shared + "\n" + _words(30, 4), _words(30_000, 5)]
    texts += [base[: 40 * i] + " edit " + base[40 * i :] for i in range(1, 12)] + ["ab " * 600, "é" * 700]
    return spark.createDataFrame([(i * 7 % 101, t, "x", i) for i, t in enumerate(texts)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def edited(spark):
    """Copies of two texts with many edits from a small set of words, so that edits recur; some keep only a shared half."""
    pick, rows = random.Random(8), []
    for base in (_words(90, 6).split(), _words(60, 7).split()):
        for k in range(70):
            text = [pick.choice(["da", "du", "di"]) if pick.random() < 0.002 * k else w for w in base]
            rows.append(" ".join(text[: 30 + k] if k % 7 == 0 else text + ["new", "end"] * (k % 3)))
    own = [_words(25, 50 + k % 6) + f" {k} " + " ".join(rows[0].split()[:40]) for k in range(30)]
    return spark.createDataFrame([(i * 31 % 1009, t, "x", i) for i, t in enumerate(rows + own)], SCHEMA).cache()


@pytest.mark.parametrize("size", [2, 5])
@pytest.mark.parametrize("table", ["docs", "edited"])
def test_near_duplicates_equal_brute_force(request, table, size):
    docs, sets = request.getfixturevalue(table), {}
    for i, t in _texts(docs).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs, shingle_words=size).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("table", ["docs", "edited"])
def test_near_duplicates_in_large_buckets_equal_brute_force(request, monkeypatch, table):
    monkeypatch.setattr(near_dedup, "FEW", 3)
    test_near_duplicates_equal_brute_force(request, table, 2)


def test_members_of_small_buckets_are_not_told_apart_by_single_shingles(spark, monkeypatch):
    """Variants of a text that lie just below the threshold, four to a text."""
    rows, save = {}, near_dedup.Workspace.save

    def watch(self, df, name):
        saved = save(self, df, name)
        rows[name] = saved.count()
        return saved

    monkeypatch.setattr(near_dedup.Workspace, "save", watch)
    texts = [_words(100 - 12 * k, 90 + g) + " " + _words(12 * k, 10 * g + k) for g in range(12) for k in range(4)]
    near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=2).collect()
    assert rows["rest-likely"] > 0
    assert rows["gains"] == 0


def test_similarity_estimate_is_close():
    pick = np.random.default_rng(3)
    a = pick.integers(0, 2**63, 900, np.uint64)
    b = np.append(a[:800], pick.integers(0, 2**63, 100, np.uint64))
    registers = near_dedup._registers([np.sort(a), np.sort(b)])
    guess = near_dedup.estimate_similarity(registers[:1], registers[1:], np.array([900.0]), np.array([900.0]))[0]
    assert abs(guess - 0.8) < 0.15


@pytest.mark.parametrize("group_rows", [1, 20_000])
def test_repeated_text_equals_brute_force(docs, monkeypatch, group_rows):
    monkeypatch.setattr(repeated_text, "GROUP_ROWS", group_rows)
    length, data = 128, {i: t.encode() for i, t in _texts(docs).items()}
    seen = Counter(b[p : p + length] for b in data.values() for p in range(len(b) - length + 1))
    for r in repeated_text.remove_repeats(docs, length=length).collect():
        text = data[r["row"]["doc_id"]]
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - length + 1):
            if seen[text[p : p + length]] > 1:
                gone[p : p + length] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        assert (bytes(r["kept"]), r["n_removed"], r["n_spans"]) == (kept, gone.sum(), (np.diff(gone.astype(int)) == -1).sum())


def test_repeated_text_keeps_whole_characters(spark):
    same = "é" * 100
    rows = spark.createDataFrame([(1, "a" + same + "è"), (2, "b" + same + "ê")], "doc_id long, text string")
    left = repeated_text.remove_repeats(rows, length=128, characters=True).collect()
    assert sorted(bytes(r["kept"]).decode() for r in left) == ["aè", "bê"]


def test_packing_holds_every_id_once(docs):
    path = tokens.vocabulary_path()
    encode = tokens.encoder(tokens.read_vocabulary(path)).encode_ordinary
    rows = packing.pack_documents(docs, path, size=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["id"], []).append((r["piece"], r["start"], r["length"]))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in _texts(docs).items():
        at = 0
        for piece, (number, start, length) in enumerate(sorted(by_doc[i])):
            assert (number, start) == (piece, at) and (length == 64 or piece == 0)
            at += length
        assert at == len(encode(t)) + 1
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_encoder_gives_the_ids_of_the_vocabulary_file():
    from tokenizers import Tokenizer

    path = tokens.vocabulary_path()
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    encode = tokens.encoder(tokens.read_vocabulary(path)).encode_ordinary
    for text in ["", " a  b\n\n c", "it's ñandú 12³ ½", "<|endoftext|>", "\t x", _words(300, 9)]:
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_bins_use_two_documents_for_a_tighter_fit():
    # Greedy filling takes 6 and 3; 2 and 2 fill the bin in place of the 3.
    assert sorted(packing.plan_bins({6: 1, 3: 1, 2: 2}, 10)[0][0]) == [2, 2, 6]


def test_leaks_are_found_and_clean_documents_left(spark, empty):
    items = spark.createDataFrame([(1, _words(60, 21)), (2, _words(12, 22)), (3, None), (4, "too short"), (1, _words(60, 21))], "item_id long, text string")
    whole, short = _words(60, 21), _words(12, 22)
    edited = whole.split()
    edited[3] = "changed"
    texts = [_words(40, 23) + ". " + whole.upper() + "! " + _words(9, 24), " ".join(edited), short, whole[: len(whole) // 2], _words(500, 25), None, ""]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert {(r["id"], r["item"]) for r in found} == {(0, 1), (1, 1), (2, 2)}
    assert {r["id"]: r["first_word"] for r in found}[0] == 40
    assert decontamination.find_leaks(empty, items).count() == 0


def test_excerpt_is_as_similar_in_the_middle_as_at_the_end(spark):
    item = _words(60, 41)
    excerpt = " ".join(item.split()[:50])
    texts = [_words(30, 42) + " " + excerpt, _words(30, 42) + " " + excerpt + " " + _words(80, 43)]
    docs, items = (spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (texts, [item]))
    found = decontamination.find_leaks(docs, items, item_column="doc_id").orderBy("id").collect()
    assert [(r["id"], r["first_word"], r["n_words"], round(r["similarity"], 3)) for r in found] == [(0, 30, 50, 0.821), (1, 30, 50, 0.821)]


def test_pipeline_tells_rows_with_repeated_and_null_ids_apart(spark, scratch):
    good, other, leaked, item = _words(150, 31), _words(150, 32), _words(90, 33), _words(60, 34)
    rows = [(1, good), (1, good), (None, good), (2, good + " end"), (2, other), (None, leaked + " " + item), (None, _words(80, 35))]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    docs.withColumn(corpus_pipeline.ROW, F.monotonically_increasing_id()).write.parquet(f"{scratch}/keyed")
    docs = spark.read.parquet(f"{scratch}/keyed")
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.cut_repeated_passages, corpus_pipeline.drop_leaked_documents):
        docs = stage(spark, docs, scratch)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == sorted([(1, good), (2, other), (0, rows[-1][1])])


def test_license_rules():
    scan = lambda t: license_scan.scan_text(t.encode())
    assert scan("Released under the MIT License. Also CC BY-NC 4.0")[:7] == (11, 2, 1, 6, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert scan("under the GNU General Public License, version 3")[5] == "gpl-3"
    assert scan("licensed under the Mozilla Public License version 2.0")[5] == "mpl-2"
    assert scan("mit freundlichen Grüßen") == (3, 0, None, None, "", "", 0.0, [])
    assert len(license_scan.KINDS) * len(license_scan.LICENSES) > 200


BSD = """Copyright (c) 2020, The Authors. All rights reserved.
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
 * conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and
 * the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 * conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
ADVERTISING = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization. "
NEITHER = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'


@pytest.mark.parametrize("labels, text", [
    ("mit", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("mit", "THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-2-clause", BSD + AS_IS),
    ("bsd-3-clause", BSD + "3. " + NEITHER + AS_IS),
    ("bsd-4-clause", BSD + ADVERTISING + "4. " + NEITHER + AS_IS),
    ("bsd-2-clause,bsd-3-clause", BSD + AS_IS + BSD + NEITHER + AS_IS),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("gpl-3", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl-2.1", "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("gpl-2", "This file is distributed under the terms of version 2 of the GNU General Public License."),
    ("gpl-3", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("gpl-3", "released under the GPLv3"),
    ("gpl-2", "Licensed under GPLv2 or later."),
    ("lgpl-3", "This library is LGPLv3."),
    ("apache-2", "licensed under Apachev2"),
    ("mpl-2", "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc-nd", "https://creativecommons.org/licenses/by-nc-nd/4.0/"),
    ("proprietary", "© 2021 Example Press. All rights reserved."),
])
def test_license_texts_are_known_without_their_titles(labels, text):
    assert license_scan.scan_text(text.encode())[5] == labels


def test_every_license_sentence_has_its_keyword():
    for label, keyword, pattern in license_scan.TEXTS:
        assert re.search(rf"\b{keyword}\b", pattern), (label, keyword)


def test_fingerprints_recover_what_differs(docs):
    pairs = docs.withColumn("other", F.concat(F.coalesce("text", F.lit("")), F.lit("\nappended line"))).withColumn("same", F.col("text"))
    for r in fingerprints.compare_versions(pairs, "doc_id", "text", ["other", "same"]).collect():
        assert r["near_same"] == 1 and r["same_fingerprint"] == r["fingerprint"] and r["near_other"] < 1
        assert r["gone_other"] <= 1 and 1 <= r["new_other"] <= 3


def test_short_and_monotonous_texts_resemble_their_edits(spark):
    names = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch maple north ocean prairie quartz".split()
    texts = [" ".join(names[i:] + names[:i]) for i in range(len(names))] + ["again " * n for n in (14, 40, 3000)]
    rows = [(t, t[: len(t) - len(t) // 3] + "0 1 2 3 4 5 6 7 8 9 " * 99, "elsewhere " + t) for t in texts]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, cut string, moved string")
    for r in fingerprints.compare_versions(docs, "doc_id", "text", ["cut", "moved"]).collect():
        assert r["near_cut"] > 0 and r["near_moved"] > 0 and r["near_cut"] < 1


def test_archives_round_trip_from_small_ranges(spark, scratch):
    noise = "".join(chr(32 + random.Random(8).randrange(90)) for _ in range(300)) * 9
    pages = [(1, "http://a", noise), (2, None, noise), (3, "http://c", None), (4, "d", "short"), (5, "e", "short"), (6, "f", noise + "é\x1f\x8b\x08")]
    files = spark.createDataFrame(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc").collect(), "path string, length long")
    rows = {r["record_id"]: r for r in warc.read_archives(files, range_bytes=97).collect()}
    assert len(rows) == 6
    assert rows["urn:page:2"]["record_type"] == "revisit" and rows["urn:page:2"]["refers_to"] == "urn:page:1"
    for i, _, html in pages:
        r, data = rows[f"urn:page:{i}"], (html or "").encode()
        assert r["payload_length"] == len(data) and r["declared_digest"] == f"sha256:{hashlib.sha256(data).hexdigest()}"
        assert r["record_type"] == "revisit" or bytes(r["payload"]) == data


def test_token_counts_across_blocks(spark, scratch):
    lengths = [0, 3, 40, 0, 1, 200]
    ids = np.concatenate([np.append(np.full(n, 7), 9) for n in lengths] + [np.full(5, 7)]).astype("<u2")
    with byte_files.new_file(scratch, ".tokens") as (path, out):
        out.write(ids.tobytes() + b"\0")
    files = spark.createDataFrame([(path, 2 * len(ids) + 1), (f"{scratch}/none", 0)], "path string, length long")
    rows = sorted((r["document"], r["n_tokens"]) for r in token_counts.count_tokens(files, 9, block_bytes=16).collect())
    assert rows == list(enumerate([*lengths, 5]))


def test_classifiers_learn_and_score_odd_texts(spark, docs, empty):
    texts = [(i, (" you idiot! " if i % 2 else " ") + _words(30, i) + ("" if i % 3 else " &&& $$$" * 9)) for i in range(240)]
    train = spark.createDataFrame(texts, "doc_id long, text string")
    labels = train.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.fit_quality(train, labels, F.col("doc_id") < 200)
    good = train.select("doc_id", quality.quality_score(spark, F.col("text"), model).alias("s")).where("doc_id >= 200").collect()
    assert np.mean([(r["s"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in good]) >= 0.9
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality_score(spark, F.col("text"), model)).collect())
    scored = toxicity.toxicity_scores(train, labels, F.col("doc_id") < 200).where("doc_id >= 200").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in scored]) >= 0.9
    assert toxicity.toxicity_scores(docs, labels.limit(0)).count() == docs.count()
    assert quality.fit_quality(empty, labels.limit(0))


def test_empty_tables(empty):
    assert near_dedup.near_duplicates(empty).count() == 0
    assert repeated_text.remove_repeats(empty).count() == 0
    assert packing.pack_documents(empty, tokens.vocabulary_path()).count() == 0
    assert license_scan.scan_licenses(empty).count() == 0
    assert warc.write_archives(empty.selectExpr("doc_id as page_id", "text as url", "text as html"), "unused").count() == 0
