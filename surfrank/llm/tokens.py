"""Token ids of texts under a byte-level BPE vocabulary stored as a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

VOCABULARY = "byte_bpe_50k.json"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_vocabulary(path: str) -> str:
    """The file's content, read where the caller runs; tasks get it with their function."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder with the ids of the vocabulary; special tokens in a text are ordinary text.

    The file writes each byte as a printable character: those of Latin-1 stand for
    themselves, the others follow in order from code point 256. Ids are also merge ranks.
    """
    stored = json.loads(vocabulary)
    if stored["pre_tokenizer"]["type"] != "ByteLevel" or stored["pre_tokenizer"]["add_prefix_space"] or stored["normalizer"]:
        raise ValueError("only plain byte-level vocabularies are supported")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"] for t in stored["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
