"""Adjacency text: grammar, de-duplication, round trips and resumable ranking."""

import os

import pytest
from pyspark.sql import functions as F

from surfrank.functions.adjacency_grammar import parse_lines
from surfrank.operators import adjacency as A
from surfrank.plans.adjacency_job import adjacency_text_lines, run_adjacency_job
from surfrank.sources.adjacency_text import read_adjacency_text, write_adjacency_text

CASES = [
    ("1:2:0.000001", (1, [2], 1e-6, None)),
    ("1000::0.000001", (1000, [], 1e-6, None)),
    ("1:2,3:0.5", (1, [2, 3], 0.5, None)),
    ("7:8:1.0E-6", (7, [8], 1e-6, None)),
    ("1:2,2:0.5", (1, [2, 2], 0.5, None)),
    ("1:2,:0.5", (1, [2], 0.5, None)),
    ("1:2,,3:0.5", (1, [2, 3], 0.5, None)),
    ("1:2:0.5:x", (1, [2], 0.5, None)),
    ("01:2:0.5", (1, [2], 0.5, None)),
    ("1:b:0.5", (None, None, None, "neighbor")),
    ("1:2", (None, None, None, "fields")),
    ("", (None, None, None, "fields")),
    ("a:2:0.5", (None, None, None, "id")),
    ("-1:2:0.5", (None, None, None, "id")),
    (" 1:2:0.5", (None, None, None, "id")),
    ("1:2:x", (None, None, None, "rank")),
    ("1:2:1e400", (None, None, None, "rank")),
    ("99999999999999999999:2:0.5", (None, None, None, "id")),
    ("1:99999999999999999999:0.5", (None, None, None, "neighbor")),
]


def test_grammar_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "line_no BIGINT, line STRING")
    got = {r["line_no"]: (r["id"], r["neighbors"], r["rank"], r["error"]) for r in parse_lines(df, keep=("line_no",)).collect()}
    for i, (line, want) in enumerate(CASES):
        assert got[i] == want, line


def test_dedupe_keeps_greatest_rank_then_list(spark):
    rows = [(1, [2], 0.25), (1, [3], 0.5), (2, [1, 2], 0.5), (2, [1, 3], 0.5), (3, [4], 0.1), (3, [4, 0], 0.1), (3, [4], 0.1)]
    df = spark.createDataFrame(rows, "id BIGINT, neighbors ARRAY<BIGINT>, rank DOUBLE")
    got = {r["id"]: (r["neighbors"], r["rank"]) for r in A.dedupe_records(df).collect()}
    assert got == {1: ([3], 0.5), 2: ([1, 3], 0.5), 3: ([4, 0], 0.1)}


def test_write_then_read_round_trip(spark, scratch):
    rows = [(1, [2, 2, 3], 1.0 / 3), (10, [], 2.9e-7), (3, [1 << 62], 5e-324), (4, [4], 0.1)]
    df = spark.createDataFrame(rows, "id BIGINT, neighbors ARRAY<BIGINT>, rank DOUBLE")
    path = os.path.join(scratch, "adj")
    write_adjacency_text(df, path)
    back = read_adjacency_text(spark, path)
    assert back.where(F.col("error").isNotNull()).count() == 0
    got = sorted((r["id"], r["neighbors"], r["rank"]) for r in back.collect())
    assert got == sorted(rows)
    # Writing what was read gives the same lines again.
    again = sorted(r["line"] for r in A.to_lines(back.select("id", "neighbors", "rank")).collect())
    first = sorted(r["line"] for r in A.to_lines(df).collect())
    assert again == first


def test_order_by_id_text(spark):
    ids = [9, 10, 100, 11, 2, 1, 1000]
    df = spark.createDataFrame([(i,) for i in ids], "id BIGINT")
    got = [r["id"] for r in A.order_by_id_text(df).orderBy("place").collect()]
    assert got == sorted(ids, key=str)


def test_job_resumes_from_its_own_output(spark, scratch):
    """Four steps, written as text and read back, then six steps equal ten steps."""
    lines = ["1:2,3:0.2", "2:3:0.2", "3:1:0.2", "4::0.2", "5:4,9:0.2", "bad line", "5:4:0.1"]
    df = spark.createDataFrame([("in", i + 1, l) for i, l in enumerate(lines)], "file STRING, line_no BIGINT, line STRING")
    ten, res10 = run_adjacency_job(spark, df, os.path.join(scratch, "ten"), iterations=10)
    four, _ = run_adjacency_job(spark, df, os.path.join(scratch, "four"), iterations=4)
    resumed_lines = adjacency_text_lines(spark, os.path.join(scratch, "four", "adjacency"))
    six, _ = run_adjacency_job(spark, resumed_lines, os.path.join(scratch, "six"), iterations=6)
    a = {r["id"]: r["rank"] for r in ten.collect()}
    b = {r["id"]: r["rank"] for r in six.collect()}
    assert set(a) == set(b) == {1, 2, 3, 4, 5}
    for k in a:
        assert b[k] == pytest.approx(a[k], rel=1e-12)
    q = spark.read.parquet(os.path.join(scratch, "ten", "quarantine")).collect()
    assert [(r["line_no"], r["error"]) for r in q] == [(6, "fields")]
    assert len(res10.trace) == 10 and res10.trace[0].dangling_mass == pytest.approx(0.2)


def test_a_line_break_within_a_field_is_malformed(spark):
    rows = spark.createDataFrame([("f", 1, "1:2:0.5\r"), ("f", 2, "1\r:2:0.5"), ("f", 3, "1:2\n:0.5")], "file STRING, line_no BIGINT, line STRING")
    assert [r["error"] for r in parse_lines(rows).orderBy("line_no").collect()] == ["rank", "id", "neighbor"]


def test_line_numbers_of_files_read_in_several_splits(spark, scratch):
    from surfrank.plans.adjacency_job import adjacency_text_lines

    for name, n in (("a", 3000), ("b", 2000)):
        with open(f"{scratch}/{name}.txt", "w") as f:
            f.writelines(f"{i}:{i}:0.5\n" for i in range(1, n + 1))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = adjacency_text_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 5000 and all(r["line"].startswith(f"{r['line_no']}:") for r in rows)


def test_stopped_job_continues_from_its_last_step(spark, scratch):
    # Made-up snapshot and follow changes; vertex 9 has no record yet, an unfollow names no edge.
    lines = spark.createDataFrame([("f", 1, "1:2,3,3:0.5"), ("f", 2, "2:1:0.3"), ("f", 3, "3::0.2"), ("f", 4, "x:1:1")], "file string, line_no long, line string")
    rows = [(1, 1, 3, " Unfollow\n", 1), (2, 3, 1, "follow", 1), (3, 9, 1, "follow", 2), (4, 9, 2, "follow", 2), (5, 9, 2, "unfollow", 3), (6, 8, 1, "unfollow", 1), (7, 1, 2, "follow", 1)]
    events = spark.createDataFrame(rows, "event_id long, follower_id long, followee_id long, action string, event_time int")
    job = lambda name, n: run_adjacency_job(spark, lines, os.path.join(scratch, name), iterations=n, events=events)
    whole, _ = job("whole", 7)
    job("parts", 4)
    resumed, made = job("parts", 7)
    assert [s.iteration for s in made.trace] == [5, 6, 7]
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    assert {r["id"]: r["neighbors"] for r in whole.collect()} == {1: [2], 2: [1], 3: [1], 9: [1]}
    again = adjacency_text_lines(spark, os.path.join(scratch, "parts", "adjacency"))
    assert again.count() == 4 and spark.read.parquet(os.path.join(scratch, "parts", "quarantine")).count() == 1
