"""Token alignment against a plain version. All texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from surfrank.llm import token_alignment as T
from surfrank.llm.tokens import vocabulary_path


def _brute(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(vocabulary_path()), sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, T.PIECES))
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(plain)))}
    counts, found = Counter(), []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_b) != (" " + text).encode():
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        owner = [[k for k, x in enumerate(side) for _ in x] for side in (bytes_a, bytes_b)]
        links = sorted(set(zip(*owner)))
        groups, x, y, start = [], 0, 0, (0, 0)
        while x < len(ids_a) or y < len(ids_b):
            done_a, done_b = sum(map(len, bytes_a[start[0] : x])), sum(map(len, bytes_b[start[1] : y]))
            if done_a <= done_b:
                x += 1
            else:
                y += 1
            if sum(map(len, bytes_a[start[0] : x])) == sum(map(len, bytes_b[start[1] : y])):
                groups.append(",".join(map(str, ids_a[start[0] : x])) + "|" + ",".join(map(str, ids_b[start[1] : y])))
                start = x, y
        linked = [(ids_a[i], ids_b[j]) for i, j in links]
        counts.update(linked)
        found.append((len(ids_a), len(ids_b), len(groups), linked, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(na, nb, ng, len(ls), sum(counts[p] == best[p[1]] for p in ls), sum(counts[p] for p in ls), sha) for na, nb, ng, ls, sha in found]


def test_alignment_equals_a_plain_version_for_any_cut(spark):
    pick = random.Random(3)
    words = ["the", "Überfluss", "naïve", "tokenization", "x2", "1234567", "don't", "  ", "\n\n", "日本語", "🙂", "http://a.b/c?d=e", "<s>", "<|endoftext|>", "antidisestablishmentarianism"]
    texts = [None, "", " ", "a", "a▁b c", "\t x", "nospaceatall" * 40, "é" * 500, "trailing  ", "x y z " * 80]
    texts += [" ".join(pick.choice(words) for _ in range(pick.randint(1, 150))) for _ in range(25)] + ["equal text"] * 3 + ["word " * 200 + "▁" + " word" * 200]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, key int")
    want = {i: row for i, row in enumerate(_brute(texts))}
    for range_chars, block_chars in ((1_000_000, 1_000_000), (40, 700)):
        rows = T.align_tokens(docs, vocabulary_path(), os.path.join(os.environ["TOKENIZER_DIR"], T.PIECES), range_chars=range_chars, block_chars=block_chars).collect()
        assert {r[0]: tuple(r[1:]) for r in rows} == want
    assert len(T.cut_ranges(texts[9], 40)) > 5 and len(T.cut_ranges("q" * 500, 40)) == 1


def test_alignment_of_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert T.align_tokens(none, vocabulary_path(), os.path.join(os.environ["TOKENIZER_DIR"], T.PIECES)).count() == 0
