"""License notices in texts: ordered signature rules with a keyword gate.

Texts are compared as words: runs of ASCII digits, small letters after lower-casing A-Z, and
all characters outside ASCII. Rules are regular expressions over the words with single spaces
between them. Each license has the same kinds of rule, from an explicit tag down to a bare
name, and a rule is tried only if the text has one of its license's keywords as a word.

Longer detections are taken first, and equally long ones in the order of their rules' priority.
One that lies within an interval taken before is suppressed, so that "mozilla public license version 2"
does not also count as the version-less license. Base phrases are exact and never suppressed.

Null and empty texts have no words and no license, and a score of 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.license_texts import SHORT_NAMES, TEXTS
from surfrank.llm.text_scan import text_chunks

#: Phrases that are always reported, wherever their words stand in a row.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_CC_VERSION = "(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?"

#: Label, keywords of which a text must have one, and the license's name as words.
LICENSES = [
    ("mit", "mit expat", "(?:mit|expat)"),
    ("apache-2", "apache apachev2 apache2", "apache(?: software)?(?: license)?(?: ?v(?:ersion)?)? ?2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: ?v(?:ersion)?)? ?1 1"),
    ("agpl-3", "affero agpl agplv3 agpl3", "(?:gnu )?(?:affero general public(?: license)?|agpl)(?: ?v(?:ersion)?)? ?3"),
    ("lgpl-3", "lesser lgpl lgplv3 lgpl3", "(?:gnu )?(?:lesser general public(?: license)?|lgpl)(?: ?v(?:ersion)?)? ?3"),
    ("lgpl-2.1", "lesser lgpl lgplv2 lgpl2", "(?:gnu )?(?:lesser general public(?: license)?|lgpl)(?: ?v(?:ersion)?)? ?2 1"),
    ("gpl-3", "gnu gpl gplv3 gpl3", "(?:gnu )?(?:general public(?: license)?|gpl)(?: ?v(?:ersion)?)? ?3"),
    ("gpl-2", "gnu gpl gplv2 gpl2", "(?:gnu )?(?:general public(?: license)?|gpl)(?: ?v(?:ersion)?)? ?2"),
    ("gpl", "gnu gpl", "(?:gnu general public|gnu gpl|gpl)"),
    ("gfdl", "gnu gfdl", "(?:gnu free documentation|gfdl)"),
    ("bsd-2-clause", "bsd freebsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", "bsd"),
    ("mpl-2", "mozilla mpl mplv2 mpl2", "(?:mozilla public(?: license)?|mpl)(?: ?v(?:ersion)?)? ?2(?: 0)?"),
    ("mpl", "mozilla mpl", "(?:mozilla public|mpl)"),
    ("epl-2", "eclipse epl eplv2 epl2", "(?:eclipse public(?: license)?|epl)(?: ?v(?:ersion)?)? ?2(?: 0)?"),
    ("epl", "eclipse epl", "(?:eclipse public|epl)"),
    ("eupl", "eupl european", "(?:european union public|eupl)"),
    ("cddl", "cddl", "(?:common development and distribution|cddl)"),
    ("cpl", "cpl", "(?:common public|cpl)"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "(?:zlib libpng|zlib)"),
    ("bsl-1", "boost bsl bslv1", "(?:boost software|bsl)(?: license)?(?: ?v(?:ersion)?)?(?: ?1 0)?"),
    ("artistic-2", "artistic artisticv2", "artistic(?: license)?(?: ?v(?:ersion)?)? ?2(?: 0)?"),
    ("artistic", "artistic", "artistic"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "unlicense"),
    ("postgresql", "postgresql", "postgresql"),
    ("python", "python psf", "(?:python software foundation|psf)"),
    ("ofl-1.1", "ofl sil", "(?:sil open font|open font|ofl)(?: license)?(?: ?v(?:ersion)?)?(?: ?1 1)?"),
    ("odbl", "odbl database", "(?:open database|odbl)"),
    ("cc0", "cc0 commons", "(?:cc0|creative commons zero)(?: 1 0)?"),
    ("cc-by-nc-nd", "cc commons", "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv\\w*)" + _CC_VERSION),
    ("cc-by-nc-sa", "cc commons", "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)" + _CC_VERSION),
    ("cc-by-nc", "cc commons", "(?:cc by nc|creative commons attribution non ?commercial)" + _CC_VERSION),
    ("cc-by-nd", "cc commons", "(?:cc by nd|creative commons attribution no ?deriv\\w*)" + _CC_VERSION),
    ("cc-by-sa", "cc commons", "(?:cc by sa|creative commons attribution share ?alike)" + _CC_VERSION),
    ("cc-by", "cc commons", "(?:cc by|creative commons attribution)" + _CC_VERSION),
    ("proprietary", "proprietary", "proprietary(?: and confidential)?"),
]

#: Kinds of rule in order of priority: name, strength, and the pattern around a license's name.
KINDS = [
    ("tag", 1.0, "spdx license identifier {0}"),
    ("grant", 0.95, "(?:licensed|released|distributed|available|published|provided) under (?:the |an? )?(?:terms of (?:the )?)?{0}(?: licen[sc]e)?"),
    ("terms", 0.9, "(?:subject to|governed by|in accordance with|see) the (?:terms of the )?{0}(?: licen[sc]e)?"),
    ("statement", 0.85, "licen[sc]e {0}"),
    ("name", 0.7, "(?:the )?{0} licen[sc]e"),
    ("mention", 0.5, "under (?:the |an? )?{0}"),
    ("link", 0.9, "opensource org licen[sc]es? {0}"),
]
TEXT_STRENGTH, SHORT_STRENGTH = 0.95, 0.5

_WORD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_RESULT = (
    "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "detections array<struct<label: string, kind: string, first_word: long, n_words: long>>"
)


@lru_cache(maxsize=1)
def rules() -> dict[bytes, list[tuple[int, str, str, float, re.Pattern[bytes]]]]:
    """By keyword: the rules it admits, as (priority, label, kind, strength, pattern)."""
    named = [(label, keywords, kind, strength, around.format(name)) for kind, strength, around in KINDS for label, keywords, name in LICENSES]
    texts = [(label, keyword, "text", TEXT_STRENGTH, pattern) for label, keyword, pattern in TEXTS]
    short = [(label, keywords, "short name", SHORT_STRENGTH, pattern) for label, keywords, pattern in SHORT_NAMES]
    out: dict[bytes, list] = {}
    for priority, (label, keywords, kind, strength, pattern) in enumerate(named + texts + short):
        expression = re.compile(f" {pattern}(?= )".encode().replace(b'"', rb"[\x80-\xff]*"))
        for word in keywords.split():
            out.setdefault(word.encode(), []).append((priority, label, kind, strength, expression))
    return out


def scan_text(text: bytes) -> tuple:
    """The result's columns after the id, for one UTF-8 text."""
    split = text.translate(_WORD).split()
    gate = rules().keys() & split if len(split) < 64 else rules().keys() & set(split)
    if not gate:
        return len(split), 0, None, None, "", "", 0.0, []
    joined = b" " + b" ".join(split) + b" "
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    word = lambda at: int(np.searchsorted(spaces, at))
    starts, base = [], set()
    for phrase, label in BASE_PHRASES.items():
        at = joined.find(needle := f" {phrase} ".encode())
        while at >= 0:
            starts.append(word(at))
            base.add(label)
            at = joined.find(needle, at + 1)
    found = []
    for priority, label, kind, strength, pattern in {r[0]: r for w in gate for r in rules()[w]}.values():
        found += ((m.start(), -m.end(), priority, label, kind, strength) for m in pattern.finditer(joined))
    # In this order a hit lies within an earlier one exactly if it ends no later than the farthest end so far.
    taken, reach = [], -1
    for hit in sorted(found):
        if -hit[1] > reach:
            taken.append(hit)
            reach = -hit[1]
    labels = base | {t[3] for t in taken}
    score = max([1.0 * bool(base), *(t[5] for t in taken)])
    detections = [{"label": label, "kind": kind, "first_word": word(start), "n_words": word(-end) - word(start)} for start, end, _, label, kind, _ in taken]
    return len(split), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score, detections


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License labels of every row of ``docs``, with their detections; positions count words from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            whole = data.tobytes()
            columns = list(zip(*(scan_text(whole[a:b]) for a, b in zip(offsets[:-1], offsets[1:]))))
            numbers, texts = pa.int64(), pa.string()
            spot = pa.struct([("label", texts), ("kind", texts), ("first_word", numbers), ("n_words", numbers)])
            types = [numbers, numbers, numbers, numbers, texts, texts, pa.float64(), pa.list_(spot)]
            names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
            yield pa.RecordBatch.from_arrays([rows["id"], *(pa.array(c, t) for c, t in zip(columns, types))], names)

    source = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return source.mapInArrow(run, _RESULT)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
