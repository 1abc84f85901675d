"""License scans against a plain version of their rules. All texts are made up for the test."""

import random
import re
import time

from surfrank.llm.license_scan import BASE_PHRASES, rules, scan_text


def _plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    places, labels = [], set()
    for phrase, label in BASE_PHRASES.items():
        part = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(part)] == part]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def _without_contained(text):
    """Detections by comparing every hit with every longer one, or an equal one of a rule before it."""
    joined = f" {text} ".encode()
    hits = {(m.start(), m.end(), r[0], r[1]) for group in rules().values() for r in group for m in r[4].finditer(joined)}
    order = lambda h: (h[0] - h[1], h[2])
    return sorted((h[0], h[3]) for h in hits if not any(order(o) < order(h) and o[0] <= h[0] and h[1] <= o[1] for o in hits))


def test_base_columns_and_detections_equal_a_plain_version():
    pick = random.Random(6)
    parts = ["Under the MIT License", "apache license, version 2", "CC-BY NC", "cc by", "the", "released under the gplv3", "Élan", "all rights reserved", "under the", "mit license version 2"]
    for _ in range(150):
        text = pick.choice([" ", ", ", "\n"]).join(pick.choice(parts) for _ in range(pick.randint(0, 12)))
        got = scan_text(text.encode())
        assert got[:5] == _plain(text)
        plain = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
        starts = [i for i, c in enumerate(f" {plain} ") if c == " "]
        assert sorted((starts[d["first_word"]], d["label"]) for d in got[7]) == sorted((len(f" {plain} ".encode()[:at].decode()), label) for at, label in _without_contained(plain))


def test_many_notices_take_seconds():
    begun = time.time()
    found = scan_text(b"released under the mit license by us. " * 100_000)
    assert found[1] == len(found[7]) == 100_000
    assert time.time() - begun < 60
