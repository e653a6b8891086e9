"""Announced uploads to Gold rules, and rules tried on other baskets."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from basketry.operators import mining, recommend
from basketry.schemas import RAW_COLUMNS
from basketry.sources import landing


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc)


def _sales(order: str, *items: str) -> bytearray:
    lines = [",".join(RAW_COLUMNS)]
    for item in items:
        lines.append(",".join({"Order_ID": order, "Sub_Category": item, "Product_Name": item}.get(c, "") for c in RAW_COLUMNS))
    return bytearray("\n".join(lines).encode())


@pytest.fixture
def uploads(spark):
    # Uploads made up for this test: two landings of a path, one never announced, one unreadable.
    files = [("a b.csv", _at(1), _sales("1", "Tea", "Cup")), ("a b.csv", _at(5), _sales("2", "Tea")),
             ("late.csv", _at(9), _sales("3", "Pen")), ("alone.csv", _at(1), _sales("4", "Pen")), ("bad.csv", _at(1), bytearray(b"\xff"))]

    def note(key):
        return json.dumps({"Records": [{"s3": {"bucket": {"name": "shop"}, "object": {"key": key}}}]})

    events = [(1, _at(2), note("a+b.csv")), (2, _at(3), note("a+b.csv")), (3, _at(8), note("late.csv")),
              (4, _at(2), note("bad.csv")), (5, _at(2), "{}"), (6, _at(2), "{")]
    rows = [(p, t, len(c), c) for p, t, c in files]
    return (spark.createDataFrame(events, "event_id bigint, received_at timestamp, payload string"),
            spark.createDataFrame(rows, "path string, arrived_at timestamp, size_bytes bigint, content binary"))


def test_only_announced_landings_are_loaded_once(uploads):
    found = landing.announced_files(*uploads).select("path", "size_bytes").collect()
    assert sorted(r.path for r in found) == ["a b.csv", "bad.csv"]
    assert {r.size_bytes for r in found if r.path == "a b.csv"} == {len(_sales("1", "Tea", "Cup"))}


def test_rules_on_other_baskets(spark):
    def made(sets):
        return spark.createDataFrame([(str(i), s) for i, s in enumerate(sets)], "Order_ID string, items array<string>")

    rules = mining.rule_metrics(mining.association_rules(mining.frequent_itemsets(made([["a", "b"], ["a", "b", "c"], ["c", "d"]]))))
    later = [["a", "b"], ["a"], ["a", "c"], [], ["c"]]
    found = {(tuple(r.antecedent), tuple(r.consequent)): tuple(r)[4:] for r in recommend.rules_on_other_baskets(rules, made(later)).collect()}
    assert len(found) == rules.count()
    for (left, right), (count, confidence, lift) in found.items():
        held = [b for b in later if set(left) <= set(b)]
        share = sum(set(right) <= set(b) for b in later) / len(later)
        expected = sum(set(right) <= set(b) for b in held) / len(held) if held else None
        assert (count, confidence) == (len(held), expected)
        assert lift == (pytest.approx(expected / share) if held and share else None)
    nothing = recommend.rules_on_other_baskets(rules, made(later).limit(0)).collect()
    assert len(nothing) == len(found) and {tuple(r)[4:] for r in nothing} == {(0, None, None)}


def test_ranks_follow_confidence_then_lift_then_name(spark):
    rows = spark.createDataFrame([("1", ["x"]), (None, ["x"]), ("2", []), ("3", ["x", "p"])], "Order_ID string, items array<string>")
    rules = spark.createDataFrame(
        [(["x"], ["p"], 1, 3, 9, 1 / 3, 10), (["x"], ["q"], 2, 6, 5, 2 / 6, 10), (["x"], ["b"], 2, 6, 5, 2 / 6, 10), (["x"], ["a"], 1, 4, 1, 0.25, 10)],
        "antecedent array<string>, consequent array<string>, freq bigint, antecedent_freq bigint, consequent_freq bigint, confidence double, baskets bigint")
    found = sorted(((r.Order_ID or "", r["rank"], r.item) for r in recommend.ranked_recommendations(rows, rules).collect()))
    full = [(1, "b"), (2, "q"), (3, "p"), (4, "a")]
    assert found == [("", *f) for f in full] + [("1", *f) for f in full] + [("3", 1, "b"), ("3", 2, "q"), ("3", 3, "a")]
    assert recommend.ranked_recommendations(rows, rules.limit(0)).count() == 0
