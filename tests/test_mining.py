"""Frequent itemsets, rules and rule measures against hand-computed and brute-force results."""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.operators import baskets as bk
from basketry.operators import mining
from basketry.schemas import GOLD_COLUMNS


def basket_frame(spark, lists):
    rows = [(str(i), sorted(set(x))) for i, x in enumerate(lists)]
    return spark.createDataFrame(rows, "Order_ID string, items array<string>").withColumn("n_items", F.size("items"))


def rules_by_sides(gold):
    return {(r.antecedents, r.consequents): r for r in gold.collect()}


def test_golden_rules_from_word_baskets(spark):
    # One-line orders reconstructing the published two-rule result: 1,448 'Office Supplies',
    # 4,273 'Furniture' and 4,273 'Technology' orders.
    lines = [("O%05d" % i, "Office Supplies") for i in range(1448)]
    lines += [("F%05d" % i, "Furniture") for i in range(4273)]
    lines += [("T%05d" % i, "Technology") for i in range(4273)]
    rows = spark.createDataFrame(lines, "Order_ID string, Sub_Category string")
    gold = mining.mine_rules(bk.baskets(rows, split_on=" "), "0.005", "0.05")
    got = rules_by_sides(gold)
    assert set(got) == {("Office", "Supplies"), ("Supplies", "Office")}
    for r in got.values():
        assert r.antecedent_support == r.consequent_support == r.support == 0.14488693215929557
        assert r.confidence == 1.0
        assert r.lift == 6.901933701657459
        assert r.leverage == 0.12389470904876326
        assert math.isinf(r.conviction) and r.conviction > 0
        assert r.zhangs_metric == 1.0000000000000002
    whole = mining.mine_rules(bk.baskets(rows), "0.005", "0.05")
    assert whole.columns == GOLD_COLUMNS and whole.count() == 0
    summary = mining.rule_summary(whole).first()
    assert (summary.total_rules_discovered, summary.max_lift_metric) == (0, 0.0)


# The twelve rules of five baskets at support 0.4, with their measures to four places.
MULTI_ITEM_RULES = {
    ("a", "b"): (0.8, 0.6, 0.6, 0.75, 1.25, 0.12, 1.6, 1.0),
    ("a", "c"): (0.8, 0.4, 0.4, 0.5, 1.25, 0.08, 1.2, 1.0),
    ("b", "a"): (0.6, 0.8, 0.6, 1.0, 1.25, 0.12, math.inf, 0.5),
    ("b", "c"): (0.6, 0.4, 0.4, 0.6667, 1.6667, 0.16, 1.8, 1.0),
    ("c", "a"): (0.4, 0.8, 0.4, 1.0, 1.25, 0.08, math.inf, 0.3333),
    ("c", "b"): (0.4, 0.6, 0.4, 1.0, 1.6667, 0.16, math.inf, 0.6667),
    ("a, b", "c"): (0.6, 0.4, 0.4, 0.6667, 1.6667, 0.16, 1.8, 1.0),
    ("a, c", "b"): (0.4, 0.6, 0.4, 1.0, 1.6667, 0.16, math.inf, 0.6667),
    ("b, c", "a"): (0.4, 0.8, 0.4, 1.0, 1.25, 0.08, math.inf, 0.3333),
    ("a", "b, c"): (0.8, 0.4, 0.4, 0.5, 1.25, 0.08, 1.2, 1.0),
    ("b", "a, c"): (0.6, 0.4, 0.4, 0.6667, 1.6667, 0.16, 1.8, 1.0),
    ("c", "a, b"): (0.4, 0.6, 0.4, 1.0, 1.6667, 0.16, math.inf, 0.6667),
}


def test_multi_item_consequents(spark):
    baskets_df = basket_frame(spark, [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["a"], []])
    got = rules_by_sides(mining.mine_rules(baskets_df, "0.4", "0.05"))
    assert set(got) == set(MULTI_ITEM_RULES)
    for sides, expected in MULTI_ITEM_RULES.items():
        values = tuple(getattr(got[sides], c) for c in GOLD_COLUMNS[2:])
        for v, e in zip(values, expected):
            assert (math.isinf(v) and math.isinf(e)) or round(v, 4) == e, (sides, values)


def test_threshold_is_exact(spark):
    baskets_df = basket_frame(spark, [["a"]] * 7 + [[]] * 93)
    found = mining.frequent_itemsets(baskets_df, 0.07).collect()
    assert [(r["items"], r.freq) for r in found] == [(["a"], 7)]


def test_zero_zhang_and_infinite_conviction(spark):
    got = rules_by_sides(mining.mine_rules(basket_frame(spark, [["a", "b"], ["a"]]), "0.4", "0.05"))
    assert set(got) == {("a", "b"), ("b", "a")}
    assert got[("a", "b")].zhangs_metric == 0.0 and got[("b", "a")].zhangs_metric == 0.0
    assert math.isinf(got[("b", "a")].conviction)


def test_null_items_and_repeats(spark):
    rows = spark.createDataFrame(
        [("1", "x"), ("1", "x"), ("1", "y"), ("2", None), ("3", ""), (None, "x"), (None, "z")],
        "Order_ID string, Sub_Category string",
    )
    got = {r.Order_ID: (r["items"], r.n_items) for r in bk.baskets(rows).collect()}
    assert got == {"1": (["x", "y"], 2), "2": ([], 0), "3": ([], 0), None: (["x", "z"], 2)}
    found = {tuple(r["items"]): r.freq for r in mining.frequent_itemsets(bk.baskets(rows), "0.5").collect()}
    assert found == {("x",): 2}


def test_empty_input(spark):
    empty = spark.createDataFrame([], "Order_ID string, Sub_Category string")
    gold = mining.mine_rules(bk.baskets(empty))
    assert gold.columns == GOLD_COLUMNS and gold.count() == 0
    assert mining.frequent_itemsets(bk.baskets(empty)).count() == 0


def brute_force(lists, threshold):
    n = len(lists)
    sets = [frozenset(x) for x in lists]
    vocab = sorted(set().union(*sets)) if sets else []
    out = {}
    for k in range(1, len(vocab) + 1):
        for combo in itertools.combinations(vocab, k):
            f = sum(1 for s in sets if s.issuperset(combo))
            if f and Fraction(f, n) >= Fraction(threshold):
                out[combo] = f
    return out


@settings(max_examples=8, deadline=None)
@given(
    lists=st.lists(st.lists(st.sampled_from("abcdef"), max_size=5), min_size=1, max_size=25),
    threshold=st.sampled_from(["0.04", "0.1", "0.2", "0.25", "0.5"]),
)
def test_itemsets_equal_brute_force(spark, lists, threshold):
    found = mining.frequent_itemsets(basket_frame(spark, lists), threshold).collect()
    assert {tuple(r["items"]): r.freq for r in found} == brute_force(lists, threshold)


def test_grouped_mining_equals_separate_runs(spark):
    groups = {
        "north": [["a", "b"], ["a", "b", "c"], ["b", "c"], ["a"]],
        "south": [["a", "c"], ["c"], ["a", "c"], ["b"], []],
        None: [["a", "b"], ["a", "b"]],
    }
    rows = [(g, f"{g}-{i}", item) for g, ls in groups.items() for i, items in enumerate(ls)
            for item in (items or [None])]
    lines = spark.createDataFrame(rows, "Region string, Order_ID string, Sub_Category string")
    grouped = mining.mine_rules(bk.baskets(lines, group_cols=["Region"]), "0.3", "0.5", group_cols=["Region"])
    got = sorted((tuple(r) for r in grouped.collect()), key=str)
    expected = []
    for g, ls in groups.items():
        one = mining.mine_rules(basket_frame(spark, ls), "0.3", "0.5")
        expected += [(g, *tuple(r)) for r in one.collect()]
    assert len(got) > 0
    assert got == sorted(expected, key=str)


def test_max_len(spark):
    baskets_df = basket_frame(spark, [["a", "b", "c"]] * 3)
    found = mining.frequent_itemsets(baskets_df, "0.5", max_len=2).collect()
    assert max(len(r["items"]) for r in found) == 2 and len(found) == 6


def test_too_wide_itemset_is_rejected(spark):
    wide = [list("abcdefghij")] * 2
    itemsets = mining.frequent_itemsets(basket_frame(spark, wide), "0.5")
    with pytest.raises(Exception):
        mining.association_rules(itemsets, max_itemset=4).collect()
