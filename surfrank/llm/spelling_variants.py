"""Groups spelling variants of words: each word finds the frequent word one edit away from it.

The vocabulary is read by a minimised acceptor. Composed with a transducer that makes one edit,
and with the acceptor again, it accepts the pairs of words that differ by one inserted, deleted
or replaced character. Before the edit both words are in the same state, after it in a pair of
states whose common endings complete the words.

One edit leaves the first or the last half of a word as it is. So the search is dealt out by
initial state: a task composes the acceptor of words that share a first half, or, read
backwards, a last half. Words meet only others of their length or one more or less. The largest
such group is a small part of a vocabulary, and common words are no larger than rare ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.session import Workspace

#: Shorter or rarer words have no variants.
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A word's form occurs at least so many times as often as the word.
LEAST_RATIO = 2


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters in a text, with A-Z in lower case; none for a null text."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, letters, letters.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


class Acceptor:
    """The smallest automaton that accepts the given words, which must be sorted and distinct."""

    def __init__(self, words: Iterable[str]):
        self.edges: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        open_states: list[list] = [[False, {}]]
        last = ""

        def close(depth: int) -> None:
            while len(open_states) > depth:
                final, edges = open_states.pop()
                state = known.setdefault((final, *edges.items()), len(self.edges))
                if state == len(self.edges):
                    self.edges.append(edges)
                    self.final.append(final)
                if open_states:
                    open_states[-1][1][last[len(open_states) - 1]] = state

        for word in words:
            same = next((i for i, (x, y) in enumerate(zip(last, word)) if x != y), min(len(last), len(word)))
            close(same + 1)
            open_states.extend([False, {}] for _ in word[same:])
            open_states[-1][0], last = True, word
        close(0)
        self.start = len(self.edges) - 1

    def common_endings(self, a: int, b: int) -> Iterator[str]:
        """What completes a word from both states."""
        ahead = [(a, b, "")]
        while ahead:
            a, b, text = ahead.pop()
            if self.final[a] and self.final[b]:
                yield text
            ahead += [(self.edges[a][c], self.edges[b][c], text + c) for c in self.edges[a].keys() & self.edges[b].keys()]

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words with one edit between them; some pairs come more than once."""
        ahead, endings = [(self.start, "")], {}

        def after(a: int, b: int) -> list[str]:
            if (a, b) not in endings:
                endings[a, b] = list(self.common_endings(a, b))
            return endings[a, b]

        while ahead:
            state, text = ahead.pop()
            for c, following in self.edges[state].items():
                ahead.append((following, text + c))
                yield from ((text + c + end, text + end) for end in after(following, state))
            for (c, x), (d, y) in combinations(self.edges[state].items(), 2):
                yield from ((text + c + end, text + d + end) for end in after(x, y))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each near pair, from rows sorted by group, with the other word's count."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("part", "backwards", "shorter", "rest", "word", "n")))

    found = []
    for (part, backwards, shorter), group in groupby(rows(), key=lambda r: r[:3]):
        words = {rest: (word, n) for _, _, _, rest, word, n in group}
        if len(words) > 1:
            for pair in Acceptor(sorted(words)).one_edit_apart():
                (a, n_a), (b, n_b) = words[pair[0]], words[pair[1]]
                if min(len(a), len(b)) == shorter:
                    found += [(a, b, n_b), (b, a, n_a)]
        if len(found) > 50_000:
            yield _pairs(found)
            found = []
    yield _pairs(found)


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found) if found else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "other", "n"])


def near_words(counts: DataFrame) -> DataFrame:
    """``word, other, n``: every word with each word one edit away and that word's count."""
    # As the shorter or an equal one of a pair, and as the longer one.
    classes = F.explode(F.expr(f"filter(array(length(word), length(word) - 1), l -> l >= {LEAST_LENGTH})"))
    half = "(shorter + 1) div 2"
    forwards = f"struct(false as backwards, left(word, {half}) as part, substring(word, {half} + 1) as rest)"
    mirrored = f"struct(true as backwards, left(reverse(word), shorter - {half}) as part, substring(reverse(word), shorter - {half} + 1) as rest)"
    dealt = counts.select("word", "n", classes.alias("shorter")).selectExpr("word", "n", "shorter", f"inline(array({forwards}, {mirrored}))")
    keys = ["part", "backwards", "shorter"]
    pairs = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_near_words, "word string, other string, n long")
    return pairs.repartition("word").dropDuplicates(["word", "other"])


def _last_forms(space: Workspace, forms: DataFrame) -> DataFrame:
    """``word, root``: follow forms to the last. Counts at least double along the way, so it is short."""
    reached, step = space.save(forms.select("word", F.col("form").alias("root")), "forms0"), 0
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = space.save(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"forms{step + 1}")
        space.drop(f"forms{step}")
        reached, step = jumped.select("word", "root"), step + 1
        if jumped.where("moved").isEmpty():
            return reached


def group_variants(occurrences: DataFrame) -> DataFrame:
    """Group the words of ``occurrences``, one row ``word`` for each time a word occurs.

    Returns ``word, form, root, n, n_near, form_n`` for each word of at least five characters
    and three occurrences. ``form`` is the most frequent of the words one edit away (ties: the
    first in code-point order) if it occurs at least twice as often, else null. ``root`` is where
    forms lead in the end, or the word itself. Null words are ignored.
    """
    space = Workspace(occurrences.sparkSession, "spelling-variants")
    counts = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(f"length(word) >= {LEAST_LENGTH} and n >= {LEAST_COUNT}")
    counts = space.save(counts, "counts")
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "other")).alias("best"))
    is_form = f"-best.n >= {LEAST_RATIO} * n"
    words = counts.join(near, "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0L) as n_near", f"if({is_form}, best.other, null) as form", f"if({is_form}, -best.n, null) as form_n"
    )
    words = space.save(words, "words")
    roots = _last_forms(space, words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
