"""Best-fit packing of tokenised documents into sequences of one length.

Only the number of pieces of each length decides how they fit together. These counts, one for each
possible length, are packed in bulk; every piece then finds its place by its number among the pieces
of its length.
"""

from __future__ import annotations

import re
import zlib
from bisect import insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import text_blocks, texts_of
from basketry.llm.bpe import encoder
from basketry.llm.ranks import add_ranks
from basketry.llm.storage import stored
from basketry.llm.token_counts import split_words

CAPACITY = 2048
END_ID = 0
# The encoder's pattern search gives up on runs of a million blanks; longer texts are cut into words here.
ENCODED_CHARS = 500_000
PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of a text of any length; a special token's string gives that token."""
    encode = encoder(vocabulary)
    if len(text) <= ENCODED_CHARS:
        return encode.encode_to_numpy(text, allowed_special="all")
    special = "|".join(map(re.escape, sorted(encode.special_tokens_set, key=len, reverse=True)))
    parts: list[list[int]] = []
    known: dict[str, list[int]] = {}
    for number, part in enumerate(re.split(f"({special})", text) if special else [text]):
        if number % 2:
            parts.append([encode.encode_single_token(part)])
            continue
        for word in chain.from_iterable(split_words(part)):
            if word not in known:
                known[word] = encode._encode_single_piece(word)
            parts.append(known[word])
    return np.fromiter(chain.from_iterable(parts), np.uint32)


def pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token pieces of every document: place in the document, length and checksum of the ids.

    A document is its text's ids and an end id. One longer than ``capacity`` is cut into pieces of
    that length; what is left over is its first piece. A null text is empty: one piece with the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            rows, places = [], []
            for row, text in enumerate(texts_of(block, text_col)):
                ids = np.append(token_ids(text, vocabulary), END_ID).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for number, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append(row)
                    places.append((number, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            number, start, length, crc = np.array(places, np.int64).reshape(-1, 4).T
            arrays = [block.column(id_col).take(pa.array(rows, pa.int64())), pa.array(number.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*arrays, *map(pa.array, (start, length, crc))],
                                             [id_col, "piece", "start", "length", "ids_crc32"])

    source = docs.select(id_col, text_col)
    return source.mapInArrow(cut, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, {PIECES}")


class Layout:
    """Where each piece goes, as runs of equal moves.

    A run puts pieces number ``first`` to ``first + n - 1`` of one length into sequences ``sequence``
    to ``sequence + n - 1``, all at the same ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left, self.used = capacity, dict(counts), dict.fromkeys(counts, 0)
        self.runs: list[tuple[int, int, int, int]] = []  # length, first, sequence, offset
        self.gaps: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, sequences)
        self.widths: list[int] = []  # the gaps there are, ascending
        self.sequences = 0
        self._match_large()
        self._fill_gaps()

    def _put(self, length: int, sequence: int, n: int, offset: int) -> None:
        self.runs.append((length, self.used[length], sequence, offset))
        self.used[length] += n
        self.left[length] -= n

    def _leave(self, gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in self.gaps:
                self.gaps[gap] = []
                insort(self.widths, gap)
            self.gaps[gap].append((sequence, n))

    def _open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def _match_large(self) -> None:
        """Pieces above a third of the capacity: each of the longest takes the longest partner that fits."""
        large = sorted((size for size in self.left if 3 * size > self.capacity), reverse=True)
        for length in large:
            for other in large:
                if other > length or length + other > self.capacity or not self.left[other]:
                    continue
                n = self.left[length] // 2 if other == length else min(self.left[length], self.left[other])
                if n:
                    at = self._open(n)
                    self._put(length, at, n, 0)
                    self._put(other, at, n, length)
                    self._leave(self.capacity - length - other, at, n)
            if n := self.left[length]:
                at = self._open(n)
                self._put(length, at, n, 0)
                self._leave(self.capacity - length, at, n)

    def _fill_gaps(self) -> None:
        """Smaller pieces, longest first: each goes where the gap is tightest, or into a new sequence."""
        for length in sorted((size for size in self.left if 3 * size <= self.capacity), reverse=True):
            while left := self.left[length]:
                gap = next((width for width in self.widths if width >= length), None)
                if gap is None:
                    gap, n = self.capacity, -(-left // (self.capacity // length))
                    at = self._open(n)
                else:
                    at, n = self.gaps[gap].pop()
                    if not self.gaps[gap]:
                        del self.gaps[gap]
                        self.widths.remove(gap)
                # A sequence that has taken one piece is the tightest for the next, until it is full.
                each = min(gap // length, left)
                full = min(n, left // each)
                for turn in range(each):
                    self._put(length, at, full, self.capacity - gap + turn * length)
                self._leave(gap - each * length, at, full)
                self._leave(gap, at + full, n - full)


def pack(found: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces; every sequence is filled without gaps from 0.

    The counts of pieces by length reach the driver: ``capacity`` numbers at most, whatever the input.
    """
    counts = {length: n for length, n in found.groupBy("length").count().collect()}
    layout = Layout(counts, capacity)
    ranked = add_ranks(found, "length", F.xxhash64(id_col, "piece"), [id_col, "piece"], "number")
    if not layout.runs:
        return found.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    runs = np.array(sorted(layout.runs), np.int64)
    starts = runs[:, 0] << 44 | runs[:, 1]
    schema = ranked.schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(starts, length.astype(np.int64) << 44 | number, "right") - 1
            columns = [*batch.columns[:-1], pa.array(runs[at, 2] + number - runs[at, 1]), pa.array(runs[at, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = ranked.select(*found.columns, "number")
    kinds = ", ".join(f"`{name}` {schema[name].dataType.simpleString()}" for name in found.columns)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id bigint, `offset` bigint")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise all documents and pack their pieces into as few sequences as best fit finds.

    Returns a row for each piece: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Repeated rows are packed each; an empty table gives no rows.
    """
    return pack(stored(pieces(docs, vocabulary, capacity, id_col, text_col), "packing"), capacity, id_col)
