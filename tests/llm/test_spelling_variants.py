"""Spelling variants against brute force. All words are made up for the test."""

import random
from collections import Counter

from surfrank.llm.spelling_variants import Acceptor, group_variants, letter_runs


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_acceptor_finds_all_pairs_and_is_small():
    pick = random.Random(2)
    words = sorted({"".join(pick.choice("ab") for _ in range(pick.randint(0, 7))) for _ in range(90)})
    got = {frozenset(p) for p in Acceptor(words).one_edit_apart()}
    assert got == {frozenset((a, b)) for a in words for b in words if _one_edit(a, b)}
    assert len(Acceptor(["bake", "cake", "lake", "take"]).edges) == 5


def test_variants_equal_brute_force(spark):
    pick = random.Random(4)
    stems = ["".join(pick.choice(["ka", "lo", "é", "n", "tt"]) for _ in range(pick.randint(3, 6))) for _ in range(60)]
    words = ["z" * 3000] * 4 + ["z" * 2999] * 9 + ["abcd"] * 9 + ["abcde"] * 2 + [None] * 5
    for stem in stems:
        for _ in range(pick.randint(1, 40)):
            i = pick.randrange(len(stem))
            words.append(pick.choice([stem] * 6 + [stem[:i] + stem[i + 1 :], stem[:i] + "o" + stem[i:], stem[:i] + "o" + stem[i + 1 :]]))
    n = {w: c for w, c in Counter(words).items() if w and c >= 3 and len(w) >= 5}
    near = {w: sorted((v for v in n if _one_edit(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 2 * n[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = group_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    assert sorted(map(tuple, got)) == sorted(((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n), key=lambda r: r[0])
    assert any(form[w] and root(w) != form[w] for w in n)


def test_letter_runs_and_no_words(spark):
    texts = spark.createDataFrame([("Don't STOP Élan-1xĀy",), (None,)], "text string")
    assert [r[0] for r in texts.select(letter_runs(texts.text)).collect()] == [["don", "t", "stop", "Élan", "x", "y"], None]
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0
