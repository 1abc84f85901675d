"""Histories, coordinated follows, cores, reach, campaigns and communities on made-up graphs."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from surfrank.plans.campaign_accounts import widest_cover
from surfrank.plans.follow_history import FollowHistory
from surfrank.plans.follow_suggestions import backtest
from surfrank.session import Workspace

DAY = datetime(2026, 1, 1)


def day(n):
    return None if n is None else DAY + timedelta(days=n)


@pytest.fixture(scope="module")
def follows():
    """Made-up follows of 150 ids: everybody follows 0, groups of ten follow each other more."""
    pick = random.Random(11)
    pairs = {(a, pick.randrange(150)) for a in range(150) for _ in range(4)} | {(a, 0) for a in range(150)}
    pairs |= {(a, a // 10 * 10 + pick.randrange(10)) for a in range(150) for _ in range(6)}
    return sorted((a, b) for a, b in pairs if a != b)


def events(spark, rows):
    kind = "event_id long, follower_id long, followee_id long, action string, event_time timestamp"
    return spark.createDataFrame([(e, a, b, act, day(t)) for e, a, b, act, t in rows], kind)


def test_history_example_and_late_events(spark, scratch):
    start = spark.createDataFrame([(1, 2, day(1)), (1, 2, day(4)), (5, 6, None)], "follower_id long, followee_id long, followed_at timestamp")
    history = FollowHistory(spark, scratch)
    history.start(start)
    history.extend(events(spark, [(1, 1, 2, "follow", 3), (2, 1, 2, " Unfollow\t", 5), (3, 1, 2, "follow", 9), (4, 7, 8, "unfollow", 6), (5, 5, 6, "block", 2)]), 1)
    got = {tuple(r) for r in history.read().collect()}
    assert got == {(1, 2, day(1), day(5)), (1, 2, day(9), None), (5, 6, None, None)}
    # The unfollow of day 6 left no period, but it ends the follow that arrives late.
    history.extend(events(spark, [(6, 7, 8, "follow", 4), (7, 5, 6, "unfollow", 0)]), 2)
    got = {tuple(r) for r in history.read().collect()}
    assert got == {(1, 2, day(1), day(5)), (1, 2, day(9), None), (5, 6, None, day(0)), (7, 8, day(4), day(6))}


def test_history_in_batches_equals_one_batch(spark, scratch):
    pick = random.Random(3)
    rows = [(e, pick.randrange(4), pick.randrange(4), pick.choice(["follow", "unfollow"]), pick.randrange(12)) for e in range(150)]
    start = spark.createDataFrame([(a, b, day(pick.choice([None, 2, 7]))) for a in range(4) for b in range(3)], "follower_id long, followee_id long, followed_at timestamp")
    whole, parts = FollowHistory(spark, f"{scratch}/whole"), FollowHistory(spark, f"{scratch}/parts")
    parts.periods.every = parts.changes.every = 2
    whole.start(start)
    whole.extend(events(spark, rows), 1)
    parts.start(start)
    pick.shuffle(rows)
    for n in range(3):
        parts.extend(events(spark, rows[n * 50 : n * 50 + 50]), n + 1)
    parts.extend(events(spark, rows[100:]), 3)  # delivered again
    assert sorted(map(str, parts.read().collect())) == sorted(map(str, whole.read().collect()))


@pytest.mark.parametrize("pool", [3, 1000])
def test_cover_equals_greedy_choice(spark, follows, pool):
    sets = defaultdict(set)
    for a, b in follows[::3]:
        sets[b].add(a)
    reached, want = set(), []
    while len(want) < 12 and (best := min(sets, key=lambda v: (-len(sets[v] - reached), v))) is not None and sets[best] - reached:
        added = len(sets[best] - reached)
        reached |= sets[best]
        want.append((len(want) + 1, best, added, len(reached)))
    members = spark.createDataFrame([(b, a) for b in sets for a in sets[b]], "id long, member long")
    assert [tuple(r) for r in widest_cover(spark, members, 12, pool).orderBy("place").collect()] == want


def test_cover_ends_when_nothing_is_added(spark):
    members = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 4), (2, 2), (2, 3), (2, 4), (3, 5)], "id long, member long")
    assert [tuple(r) for r in widest_cover(spark, members).collect()] == [(1, 1, 4, 4), (2, 3, 1, 5)]
    assert widest_cover(spark, members.limit(0)).count() == 0


def test_backtest_counts_places_without_suggestions(spark):
    suggested = spark.createDataFrame([(1, 1, 5), (1, 2, 6), (2, 1, 7)], "account_id long, place int, suggested_id long")
    new = spark.createDataFrame([(1, 6), (2, 7), (3, 8), (4, 9)], "src long, dst long")
    got = [tuple(r) for r in backtest(suggested, new, 3).orderBy("place").collect()]
    assert got == [(1, 2, 1, 0.25), (2, 1, 1, 0.5), (3, 0, 0, 0.5)]
    assert [r.found for r in backtest(suggested, new.limit(0), 3).collect()] == [None] * 3
