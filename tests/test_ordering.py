"""Distributed ordered scans against brute force on small rows built here, hot groups included."""

import random

import pytest
from pyspark.sql import functions as F

from surfrank.operators.adjacency import global_positions, prior_max
from surfrank.operators.graph import next_in_sequence


def test_next_in_sequence_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        g = 0 if i % 3 else rnd.randint(1, 40)  # group 0 holds two thirds of the rows
        rows.append((rnd.randint(1, 50), g, rnd.choice([None, rnd.randint(1, 9)]), i))
    df = spark.createDataFrame(rows, "key BIGINT, grp BIGINT, o1 INT, o2 BIGINT")
    got = sorted(tuple(r) for r in next_in_sequence(df, "key", "grp", ["o1", "o2"], partitions=5).collect())
    want = []
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    for g, rs in by.items():
        rs.sort(key=lambda r: ((r[2] is not None), r[2] or 0, r[3]))
        for a, b in zip(rs, rs[1:]):
            want.append((a[0], b[0]))
    assert got == sorted(want)


def test_prior_max_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 30), rnd.randint(0, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "rid BIGINT, t BIGINT, v BIGINT")
    got = {r["rid"]: r["pm"] for r in prior_max(df, "t", "v", "pm", partitions=6).collect()}
    for rid, t, _ in rows:
        earlier = [v for _, t2, v in rows if t2 < t]
        assert got[rid] == (max(earlier) if earlier else None)


def test_global_positions_are_a_permutation_in_order(spark):
    vals = random.Random(1).sample(range(10_000), 500)
    df = spark.createDataFrame([(v,) for v in vals], "v BIGINT")
    got = sorted((r["place"], r["v"]) for r in global_positions(df, F.col("v"), partitions=7).collect())
    assert got == list(enumerate(sorted(vals), start=1))
