"""Ranked search against scores worked out term by term."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from basketry.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, top):
    counted = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    total = sum(c.total() for _, c in counted)
    found = set()
    for query, text in set(queries):
        scores = []
        for i, counts in counted:
            m = 75 + 25 * counts.total() * len(counted) // total
            score = 0
            for term in terms(text):
                weight = floor(1000 * log((2 * len(counted) + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * m))
            if score:
                scores.append((-score, i is None, i, score))
        found |= {(query, rank, i, score) for rank, (_, _, i, score) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("leaf", [2, 256])
def test_ranking_equals_plain_scores(spark, monkeypatch, leaf):
    monkeypatch.setattr(search, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(search, "TREE_TERMS", 300)
    made = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Ab", "aB", "字"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", "--", "x" * 5000, "w0 " * 4000, *(" ".join(made.choices(words, weights, k=made.randint(1, 60))) for _ in range(150))]
    texts += [texts[9]] * 40 + ["W0-w1_w2\x00w3\x7fw4  w5"]
    docs = [*enumerate(texts), (7, texts[8]), (None, "w3 w4")]
    queries = [(i, " ".join(made.choices(words, k=made.randint(1, 9)))) for i in range(12)] + [(3, "w1 w1 w2"), (3, "w1 w1 w2"), (None, "w5"), (20, None), (21, "nowhere")]
    docs_df = spark.createDataFrame([(i, text, 1, "x") for i, text in docs], "doc_id int, text string, n int, id string").repartition(3)
    found = search.rank_documents(docs_df, spark.createDataFrame(queries, "item_id int, text string"), top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(row) for row in found.collect()]
    # Of a repeated id, rows with equal scores are told apart by their rank only.
    assert len(rows) == len(set(rows)) and set(rows) == plain_ranking(docs, queries, 7)


def test_search_of_empty_tables(spark):
    docs, queries = (spark.createDataFrame([], f"{name} bigint, text string") for name in ("doc_id", "item_id"))
    full = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    assert search.rank_documents(docs, queries).count() == 0
    assert search.rank_documents(full, queries).count() == 0
    assert search.rank_documents(docs, full.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BYTES", 4)
    docs = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(i, text) for i, text in enumerate("a b c d e f".split())], "item_id int, text string")
    assert {(r.item_id, r.rank, r.doc_id) for r in search.rank_documents(docs, queries).collect()} == {(0, 1, 1), (1, 1, 1), (1, 2, 2), (2, 1, 2)}
