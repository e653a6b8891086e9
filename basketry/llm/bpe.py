"""Byte-level BPE vocabularies as the ``tokenizers`` library stores them in a JSON file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

# What a byte-level BPE splits a text into before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = {}, 256
    for byte in range(256):
        letters[chr(byte if byte in printable else spare)] = byte
        spare += byte not in printable
    return letters


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> tuple[dict[str, int], list[tuple[str, str]], dict[str, int]]:
    """Token ids, merges in rank order, and special tokens with their ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return spec["model"]["vocab"], merges, special


@lru_cache(maxsize=2)
def encoder(path: str):
    """A ``tiktoken`` encoding of the same vocabulary, several times faster than ``tokenizers`` itself."""
    import tiktoken

    vocab, _, special = read_vocabulary(path)
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
