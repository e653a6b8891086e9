"""Runs against a brute-force search over all starts and periods."""

from __future__ import annotations

import hashlib
import random

from basketry.llm import periodic_runs as pr


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_texts():
    made = random.Random(11)
    for _ in range(150):
        words = []
        while len(words) < made.choice((5, 30, 120)):
            piece = made.choices("abc"[: made.randint(1, 3)], k=made.randint(1, 17))
            words += piece * made.randint(1, 9) + made.choices("abcdefgh", k=made.randint(0, 3))
        yield words
    yield ["x"] * 700
    yield [*made.choices("ab", k=300)]
    yield [f"w{i % 210}" for i in range(999)] + ["end"]
    yield [str(i) for i in range(200)] * 5


def test_runs_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pr, "TILES_AT_ONCE", 5)
    texts = [" ".join(words) for words in made_texts()] + [None, "", " \t\n", "a a a a " + "  " * 7, "é\n" * 6]
    rows = [(i % 150, text, "found", 1) for i, text in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[4], "", 0), (None, texts[5], "", 0)]
    found = pr.run_report(spark.createDataFrame(rows, "doc_id int, text string, words string, id int").repartition(4))
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
        expected.append((doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                         *(hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{s},{n},{p}\n" for s, n, p in runs), kept))))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert found.columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    assert pr.run_report(spark.createDataFrame([], "doc_id int, text string")).count() == 0
