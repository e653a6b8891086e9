"""Token counts of texts under a byte-level BPE vocabulary, without building the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from basketry.llm.batches import text_blocks, texts_of, with_columns
from basketry.llm.bpe import WORD_PATTERN, byte_letters, read_vocabulary

SPLIT_CHARS = 1 << 20
KNOWN_WORDS = 200_000
_NO_RANK = np.iinfo(np.int64).max
_WORDS = regex.compile(WORD_PATTERN)


def split_words(text: str, size: int = SPLIT_CHARS) -> Iterator[list[str]]:
    """The words of a text, in lists that each cover about ``size`` characters.

    The last word of a stretch may go on beyond it, and so may the one before, if a contraction such as
    're is cut behind its r. Both are found again with the next stretch.
    """
    start, reach = 0, size
    while start < len(text):
        words = _WORDS.findall(text, start, start + reach)
        if start + reach < len(text):
            if len(words) < 3:
                reach *= 2
                continue
            del words[-2:]
        yield words
        start, reach = start + sum(map(len, words)), size


class MergeTable:
    """Counts the symbols that are left of words once all merges are done."""

    def __init__(self, path: str):
        vocab, merges, special = read_vocabulary(path)
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.byte_ids[byte] = vocab[letter]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.known: dict[str, int] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of neighbours, or no rank."""
        pairs = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NO_RANK)

    def surviving(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty word; all words take their lowest-rank merge at the same time."""
        left = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), left)
        symbol = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        rank = np.full(len(symbol), _NO_RANK)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.pair_ranks(symbol[inner], symbol[inner + 1])
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            going = np.repeat(lowest != _NO_RANK, sizes)
            lowest = np.repeat(lowest, sizes)[going]
            symbol, word, rank = symbol[going], word[going], rank[going]
            if not len(symbol):
                break
            heads = np.flatnonzero(rank == lowest)
            # Of pairs that overlap (as in "aaa") every second one merges, from the left.
            first = np.r_[True, np.diff(heads) != 1]
            run_start = np.maximum.accumulate(np.where(first, np.arange(len(heads)), 0))
            heads = heads[(np.arange(len(heads)) - run_start) % 2 == 0]
            symbol[heads] = self.merged[rank[heads]]
            left -= np.bincount(word[heads], minlength=len(left))
            stays = np.ones(len(symbol), bool)
            stays[heads + 1] = False
            heads -= np.arange(len(heads))
            symbol, word, rank = symbol[stays], word[stays], rank[stays]
            changed = np.unique(np.r_[heads, heads[heads > 0] - 1])
            last = (changed + 1 == len(word)) | (word[changed] != word[np.minimum(changed + 1, len(word) - 1)])
            rank[changed[last]] = _NO_RANK
            changed = changed[~last]
            rank[changed] = self.pair_ranks(symbol[changed], symbol[changed + 1])
        return left

    def learn(self, words: set[str]) -> None:
        """Count the words that are not known yet."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
            new = list(words)
        else:
            new = [word for word in words if word not in self.known]
        if new:
            self.known.update(zip(new, self.surviving([word.encode() for word in new]).tolist(), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string counts as that one token."""
        totals, short = [0] * len(texts), []
        for row, text in enumerate(texts):
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                totals[row] = len(parts) - 1
            for words in chain.from_iterable(map(split_words, parts)):
                if len(words) < SPLIT_CHARS // 16:
                    short.append((row, words))
                    continue
                self.learn(set(words))
                totals[row] += sum(map(self.known.__getitem__, words))
        self.learn(set(chain.from_iterable(words for _, words in short)))
        for row, words in short:
            totals[row] += sum(map(self.known.__getitem__, words))
        return totals


@lru_cache(maxsize=1)
def merge_table(path: str) -> MergeTable:
    """One table for each Python worker."""
    return MergeTable(path)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, whole.

    ``vocabulary`` is the path of a byte-level BPE file, readable on every executor. A null text is
    empty and has no bytes and no tokens. Repeated rows are counted each; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(vocabulary)
        for block in text_blocks(batches, text_col, 2 << 20):
            texts = texts_of(block, text_col)
            n_bytes = np.array([len(text.encode()) for text in texts], np.int64)
            yield with_columns(block, [id_col], n_bytes=n_bytes, n_tokens=np.array(table.count(texts), np.int64))

    source = docs.select(id_col, text_col)
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(count, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint")
