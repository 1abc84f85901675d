"""Main text of web pages, by the template that the pages of a host share.

A page is read as a stream of block tags and texts. The streams of a host are aligned one after
another into a *wrapper*, a regular expression without alternatives: parts that some pages lack
become optional, neighbours of the same kind become one repeated part, and texts that differ
become slots. Aligning two wrappers gives a wrapper again, so tasks align their own pages first,
and a host with most of the pages is no single task's work.

The wrapper tells where the host keeps its articles: in the part that its pages call so, or else
in the part that holds most of the slots' text over all pages. That also settles short pages,
whose advert or footer may be longer than the article. The text of each page is then taken from
that part, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

A null or empty page has an empty text. A page without the part of its host, or without a host,
is read by its own wrapper. Rows with repeated ids or urls are separate pages.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.session import Workspace

#: Tags that begin and end a block of text; all others stand within a text.
BLOCKS = set(
    "html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th section article main nav header footer "
    "aside form fieldset figure figcaption blockquote pre address details summary dialog hgroup menu hr head".split()
)
#: Blocks whose end tag may be left out, with the open blocks that each of them ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}
#: Blocks that hold no main text, by tag and by words in their class or id.
OTHER_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "header"}
OTHER_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|cookies?|consent|notices?"
    r"|popup|modal|newsletter|subscribe|share|sharing|social|related|comments?|replies|disqus)(?:[^a-z]|$)"
)
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|button|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S | re.I,
)
_NAME = re.compile(r"""\b(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Streams of fewer tasks than this are brought together for a host at once.
TASKS_PER_GROUP = 64


class Part:
    """A block with what is in it; ``text`` is one text's checksum, or None for a slot."""

    __slots__ = ("label", "optional", "repeated", "text", "chars", "inner", "words")

    def __init__(self, label: str, inner: list[Part] | None = None, words: str = ""):
        self.label, self.inner, self.words = label, inner or [], words
        self.optional = self.repeated = False
        self.text, self.chars = zlib.crc32(words.encode()), len(words)

    def packed(self) -> list:
        return [self.label, self.optional, self.repeated, self.text, self.chars, [x.packed() for x in self.inner]]

    @staticmethod
    def unpacked(stored: list) -> Part:
        part = Part(stored[0], [Part.unpacked(x) for x in stored[5]])
        part.optional, part.repeated, part.text, part.chars = stored[1:5]
        return part


def read_page(source: str) -> Part:
    """The blocks of a page; each run of text is a part labelled ``#``."""
    page = Part("")
    open_parts, text, at = [page], [], 0

    def end_text() -> None:
        if words := " ".join(html.unescape("".join(text)).split()):
            open_parts[-1].inner.append(Part("#", words=words))
        text.clear()

    for m in _TOKEN.finditer(source):
        text.append(source[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        end_text()
        tags = [x.label.split(" ")[0] for x in open_parts]
        if m[2]:
            if tag in tags:
                del open_parts[len(tags) - 1 - tags[::-1].index(tag) :]
            continue
        while len(open_parts) > 1 and (tags[-1] == "p" or tags[-1] in ENDS.get(tag, ())):
            open_parts.pop()
            tags.pop()
        if tag != "hr":
            names = " ".join(x.strip("\"'") for x in _NAME.findall(m[4]))
            part = Part(f"{tag} {re.sub(r'[0-9]+', '', names).lower()}".strip())
            open_parts[-1].inner.append(part)
            # Deeper blocks than any real page has stay on one level.
            if len(open_parts) < 200:
                open_parts.append(part)
    text.append(source[at:])
    end_text()
    return page


def align(one: Part, other: Part) -> Part:
    """The wrapper of two parts with the same label."""
    both = Part(one.label, _fold(_matched(one.inner, other.inner)))
    both.optional, both.repeated = one.optional or other.optional, one.repeated or other.repeated
    both.text, both.chars = one.text if one.text == other.text else None, one.chars + other.chars
    return both


def _matched(one: list[Part], other: list[Part]) -> list[Part]:
    found = []
    for kind, a, b, c, d in SequenceMatcher(None, [x.label for x in one], [x.label for x in other], autojunk=False).get_opcodes():
        if kind == "equal":
            found += [align(x, y) for x, y in zip(one[a:b], other[c:d])]
        else:
            for part in [*one[a:b], *other[c:d]]:
                part.optional = True
                found.append(part)
    return found


def _fold(parts: list[Part]) -> list[Part]:
    """Neighbours with the same label become one repeated part."""
    found: list[Part] = []
    for part in parts:
        if found and found[-1].label == part.label:
            found[-1] = align(found[-1], part)
            found[-1].repeated = True
        else:
            found.append(part)
    return found


def wrapper(part: Part) -> Part:
    """The wrapper of a single page, with its repeated parts folded."""
    folded = Part(part.label, _fold([wrapper(x) for x in part.inner]))
    folded.text, folded.chars = part.text, part.chars
    return folded


@lru_cache(maxsize=100_000)
def _is_other(label: str, in_article: bool) -> bool:
    """Whether a block holds no main text; the header of an article does."""
    tag, _, names = label.partition(" ")
    return tag in OTHER_TAGS and not (tag == "header" and in_article) or tag not in ("html", "body", "article", "main") and bool(OTHER_NAMES.search(names))


def _amount(part: Part, slots_only: bool) -> int:
    own = part.chars if part.label == "#" and (part.text is None or not slots_only) else 0
    return own + sum(_amount(x, slots_only) for x in part.inner if not _is_other(x.label, False))


def article_path(whole: Part) -> list[str]:
    """Labels that lead to the part with the articles."""
    for tag in ("article", "main"):
        named, ahead = [], [(whole, [])]
        while ahead:
            part, path = ahead.pop()
            if part.label.split(" ")[0] == tag:
                named.append((_amount(part, False), path))
            else:
                ahead += [(x, [*path, x.label]) for x in part.inner if not _is_other(x.label, False)]
        if named:
            return max(named)[1]
    slots_only, path, part = _amount(whole, True) > 0, [], whole
    while True:
        inner = [x for x in part.inner if not _is_other(x.label, False)]
        best = max(inner, key=lambda x: _amount(x, slots_only), default=None)
        # Where headings and paragraphs stand side by side, the article is complete.
        if best is None or any(re.match(r"#|p\b|h[1-6]\b", x.label) for x in inner) or 2 * _amount(best, slots_only) < _amount(part, slots_only):
            return path
        part, path = best, [*path, best.label]


def main_text(page: Part, path: list[str]) -> str | None:
    """The blocks of main text at ``path``, one a line; None if the page has no such part."""
    found = [page]
    for label in path:
        found = [x for part in found for x in part.inner if x.label == label]
    if not found:
        return None
    lines, ahead = [], found[::-1]
    while ahead:
        part = ahead.pop()
        if part.label == "#":
            lines.append(part.words)
        ahead += [x for x in reversed(part.inner) if not _is_other(x.label, True)]
    return "\n".join(lines)


def _host_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, Part] = {}
    for batch in batches:
        for host, source in zip(batch["host"].to_pylist(), batch["html"]):
            page = wrapper(read_page(source.as_py()))
            found[host] = align(found[host], page) if host in found else page
    task = TaskContext.get().partitionId()
    rows = [(host, task, json.dumps(part.packed())) for host, part in found.items()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.string(), pa.int64(), pa.string()))], ["host", "task", "wrapper"])


def _align_wrappers(rows: pa.Table) -> pa.Table:
    stored = sorted(zip(rows["task"].to_pylist(), rows["wrapper"].to_pylist()))
    whole = Part.unpacked(json.loads(stored[0][1]))
    for _, other in stored[1:]:
        whole = align(whole, Part.unpacked(json.loads(other)))
    return pa.table({"host": rows["host"][:1], "task": [stored[0][0] // TASKS_PER_GROUP], "wrapper": [json.dumps(whole.packed())]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` of all hosts in ``host, html`` rows."""
    schema = "host string, task long, wrapper string"
    own = pages.where("host is not null and length(html) > 0").select("host", "html").mapInArrow(_host_wrappers, schema)
    grouped = own.groupBy("host", F.expr(f"task div {TASKS_PER_GROUP}")).applyInArrow(_align_wrappers, schema)
    return grouped.groupBy("host").applyInArrow(_align_wrappers, schema).select("host", "wrapper")


def extract_text(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``id, url, text`` of every page."""
    space = Workspace(pages.sparkSession, "page-text")
    host = F.nullif(F.lower(F.regexp_extract(F.col(url_column), r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), F.coalesce(html_column, F.lit("")).alias("html"))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [json.dumps(article_path(Part.unpacked(json.loads(x.as_py())))) for x in batch["wrapper"]]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(found, pa.string())], ["host", "path"])

    places = space.save(host_wrappers(source).mapInArrow(paths, "host string, path string"), "places")

    @F.pandas_udf("string")
    def text(sources, paths):
        def one(source: str, path: str | None) -> str:
            page = read_page(source)
            found = main_text(page, json.loads(path)) if path else None
            return main_text(page, article_path(wrapper(page))) if found is None else found

        return sources.combine(paths, one).astype(object)

    return source.join(places, "host", "left").select("id", "url", text("html", "path").alias("text"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
