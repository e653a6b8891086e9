"""Ranked lexical search: the best documents for each of a set of queries, by a weighted sum over terms.

Only terms that occur in a query matter. Each document becomes a vector of these terms, the most
frequent first, with their counts. A task arranges its vectors in a tree in which documents with equal
first terms share a path. Every node knows the highest count of each term and the least length value
below it, and thus the highest score that any of its documents can have. A depth-first search for each
query leaves out the nodes that can't reach its best documents so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.batches import text_blocks
from basketry.llm.storage import stored

TOP = 20
LEAF_DOCUMENTS = 256
MOST_LEVELS = 100
TREE_TERMS = 1 << 22
QUERY_BYTES = 16 << 20
_LAST_ID = np.iinfo(np.int64).max
# Letters, digits and all characters beyond ASCII make up terms; A to Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return text.translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` with terms contain."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def saturated(counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """What a term's count adds for each unit of its weight; more for high counts and short documents."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * lengths)


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n`` (terms, repeats included), and ``terms`` and ``counts`` of those in the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            sizes, ends, terms, counts = [], [0], [], []
            for text in block.column("text").cast(pa.binary()).to_pylist():
                found = terms_of(text or b"")
                known = np.array([term for term in map(vocabulary.get, found) if term is not None], np.int32)
                kinds, repeats = np.unique(known, return_counts=True)
                sizes.append(len(found))
                terms.append(kinds)
                counts.append(repeats)
                ends.append(ends[-1] + len(kinds))
            offsets = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts).astype(np.int32))) for parts in (terms, counts)]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(count, "id bigint, n bigint, terms array<int>, counts array<int>")


@dataclass(slots=True)
class Node:
    """A part of the tree: bounds of what it holds, and either its branches or, in a leaf, its documents.

    ``starts`` are the places of a leaf's ``terms`` in ``rows`` and ``counts``.
    """

    terms: np.ndarray
    highest: np.ndarray
    shortest: int
    branches: list[Node]
    starts: np.ndarray | None = None
    rows: np.ndarray | None = None
    counts: np.ndarray | None = None
    ids: np.ndarray | None = None
    lengths: np.ndarray | None = None

    def bound(self, terms: np.ndarray, weights: np.ndarray) -> int:
        """No document below scores higher."""
        at = np.searchsorted(self.terms, terms)
        held = self.terms[np.minimum(at, len(self.terms) - 1)] == terms
        return int(weights[held] @ saturated(self.highest[at[held]], self.shortest))

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of each document of a leaf."""
        at = np.searchsorted(self.terms, terms)
        held = self.terms[np.minimum(at, len(self.terms) - 1)] == terms
        at = at[held]
        sizes = self.starts[at + 1] - self.starts[at]
        places = np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        rows = self.rows[places]
        total = np.zeros(len(self.ids), np.int64)
        np.add.at(total, rows, np.repeat(weights[held], sizes) * saturated(self.counts[places], self.lengths[rows]))
        return total


class TermTree:
    """The documents of one block, by their terms from the most to the least frequent.

    ``terms`` are numbered by frequency; document i has those from ``ends[i]`` to ``ends[i + 1]``.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        owner = np.repeat(np.arange(len(ids)), np.diff(ends))
        order = np.lexsort((terms, owner))
        terms, counts = terms[order], counts[order]
        keys = terms.astype(">u4").tobytes()
        paths = sorted(range(len(ids)), key=lambda i: keys[4 * ends[i] : 4 * ends[i + 1]])
        self.ids, self.lengths = ids[paths], lengths[paths]
        self.first, self.last = ends[:-1][paths], ends[1:][paths]
        self.terms, self.counts = terms, counts
        self.root = self._node(0, len(ids))

    def _shared(self, one: int, other: int) -> int:
        """How many first terms two documents share."""
        a, b = (self.terms[self.first[i] : self.last[i]] for i in (one, other))
        size = min(len(a), len(b))
        differ = np.flatnonzero(a[:size] != b[:size])
        return int(differ[0]) if len(differ) else size

    def _node(self, start: int, end: int, level: int = 0) -> Node:
        """The documents from ``start`` to ``end``. As they are sorted, the first and the last share what all do."""
        if end - start <= LEAF_DOCUMENTS or level == MOST_LEVELS:
            return self._leaf(start, end)
        depth = self._shared(start, end - 1)
        at = self.first[start:end] + depth
        following = np.where(at < self.last[start:end], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
        cuts = np.flatnonzero(np.diff(following)) + start + 1
        if not len(cuts):
            return self._leaf(start, end)
        branches, begin = [], start
        for cut, after in zip(cuts, [*cuts[1:], end], strict=True):
            # Small neighbouring branches share a leaf.
            if after - begin > LEAF_DOCUMENTS:
                branches.append(self._node(begin, cut, level + 1))
                begin = cut
        branches.append(self._node(begin, end, level + 1))
        terms = np.concatenate([branch.terms for branch in branches])
        highest = np.concatenate([branch.highest for branch in branches])
        order = np.argsort(terms, kind="stable")
        starts = np.flatnonzero(np.diff(terms[order], prepend=-1))
        return Node(terms[order][starts], np.maximum.reduceat(highest[order], starts), min(b.shortest for b in branches), branches)

    def _leaf(self, start: int, end: int) -> Node:
        sizes = self.last[start:end] - self.first[start:end]
        rows = np.repeat(np.arange(end - start), sizes)
        places = np.repeat(self.first[start:end] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        terms, counts = self.terms[places], self.counts[places]
        order = np.argsort(terms, kind="stable")
        terms, counts, rows = terms[order], counts[order], rows[order]
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        lengths = self.lengths[start:end]
        return Node(terms[starts], np.maximum.reduceat(counts, starts), int(lengths.min()), [], np.append(starts, len(terms)), rows, counts,
                    self.ids[start:end], lengths)


class Best:
    """The highest-scoring documents so far for one query: equal scores by ascending id."""

    def __init__(self, top: int):
        self.top, self.least = top, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
            order = np.lexsort((ids, -scores))[: self.top]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.top:
                self.least = int(self.scores[-1])


def search(tree: TermTree, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add a tree's documents to the best of a query, most promising branches first."""
    if not len(terms):
        return
    open_ = [(tree.root.bound(terms, weights), tree.root)]
    while open_:
        bound, node = open_.pop()
        if bound < best.least:
            continue
        if node.branches:
            open_ += sorted(((branch.bound(terms, weights), branch) for branch in node.branches), key=lambda branch: branch[0])
        else:
            best.add(node.ids, node.scores(terms, weights))


def _trees(batches: Iterator[pa.RecordBatch], order: np.ndarray, documents: int, total: int) -> Iterator[TermTree]:
    """Trees over the rows of a task, each of a bounded number of terms."""
    held, size = [], 0
    for batch in batches:
        ends = batch.column("terms").offsets.to_numpy()
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + TREE_TERMS - size, "right")) - 1)
            held.append(batch.slice(start, stop - start))
            size += int(ends[min(stop, batch.num_rows)] - ends[start])
            start = stop
            if size >= TREE_TERMS:
                yield _tree(held, order, documents, total)
                held, size = [], 0
    if held:
        yield _tree(held, order, documents, total)


def _tree(batches: list[pa.RecordBatch], order: np.ndarray, documents: int, total: int) -> TermTree:
    table = pa.Table.from_batches(batches).combine_chunks()
    ids = table["id"].fill_null(_LAST_ID).to_numpy()
    lengths = 75 + 25 * table["n"].to_numpy() * documents // total
    terms, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    ends = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
    return TermTree(ids, lengths, ends, order[terms.flatten().to_numpy()].astype(np.int64), counts.flatten().to_numpy().astype(np.int64))


def _search_block(docs: DataFrame, texts: list[bytes], top: int, id_col: str, text_col: str) -> DataFrame:
    """``query`` (its place in ``texts``), ``id`` and ``score`` of the best documents of every task."""
    spark = docs.sparkSession
    queries = [terms_of(text) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted({term for query in queries for term in query}))}
    vectors = stored(term_vectors(docs, vocabulary, id_col, text_col).where("n > 0"), "search")
    documents, total = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    frequent = np.argsort(-holding, kind="stable")
    order = np.empty_like(frequent)
    order[frequent] = np.arange(len(frequent))
    weight = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    wanted = []
    for query in queries:
        terms, repeats = np.unique(np.array([vocabulary[term] for term in query], np.int64), return_counts=True)
        by_order = np.argsort(order[terms])
        wanted.append((order[terms][by_order], (repeats * weight[terms])[by_order]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in wanted]
        for tree in _trees(batches, order, documents, total):
            for (terms, weights), found in zip(wanted, best, strict=True):
                search(tree, terms, weights, found)
        for number, found in enumerate(best):
            if len(found.ids):
                ids = pa.array(found.ids, mask=found.ids == _LAST_ID)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), number, np.int32)), ids, pa.array(found.scores)], ["query", "id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(find, "query int, id bigint, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of each query: ``query_id_col``, ``rank`` from 1, ``id_col``, ``score``.

    All documents are ranked, whole. Only scores above 0 count; equal scores go by ascending id (an
    integer), rows without an id last. Rows that repeat an id are ranked each. Queries are distinct rows of id and
    text; a query without terms, as one that is null, has no documents. Queries are answered in blocks
    of about ``QUERY_BYTES``, so their number has no limit.
    """
    distinct = queries.select(F.col(query_id_col).alias("query_id"), F.coalesce(query_text_col, F.lit("")).alias("text")).distinct()
    size = distinct.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    found = []
    for block in range(blocks):
        rows = distinct.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame([(i, row.query_id) for i, row in enumerate(rows)], f"query int, query_id {distinct.schema['query_id'].dataType.simpleString()}")
        best = _search_block(docs, [row.text.encode() for row in rows], top, id_col, text_col)
        ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        best = best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
        found.append(best.join(F.broadcast(names), "query").select(
            F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
    return reduce(DataFrame.union, found)
