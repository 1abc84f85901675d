"""Suggestions and similar audiences on a made-up graph with one celebrity, against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest
from surfrank.plans.follow_suggestions import suggest


@pytest.fixture(scope="module")
def follows():
    """Made-up follows: everybody follows account 0, who follows many back; id 999 is no account."""
    pick = random.Random(5)
    pairs = {(a, pick.randrange(120)) for a in range(1, 120) for _ in range(6)} | {(a, 0) for a in range(1, 120)}
    pairs |= {(0, b) for b in range(1, 60)} | {(3, 999), (999, 4), (999, 5)}
    return {(a, b) for a, b in pairs if a != b}


def test_suggestions_equal_brute_force_with_a_split_celebrity(spark, follows):
    onward = defaultdict(set)
    for a, b in follows:
        onward[a].add(b)
    want = []
    for a in range(120):
        via = Counter(c for b in onward[a] for c in onward[b] if c != a and c not in onward[a] and c < 120)
        best = sorted(via.items(), key=lambda x: (-x[1], x[0]))[:10]
        want += [(a, i + 1, c, n) for i, (c, n) in enumerate(best)]
    edges = spark.createDataFrame(sorted(follows), "src long, dst long")
    got = suggest(edges, spark.range(120), rows_per_share=50)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_candidates_are_not_shuffled_one_by_one(spark, follows):
    edges = spark.createDataFrame(sorted(follows), "src long, dst long")
    plan = suggest(edges, spark.range(120))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(account_id#\w+, suggested_id#", plan)
