"""Patterns against brute force on small orders made up here."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import chain, combinations
from math import comb, log10

import pytest

from basketry.operators import baskets, mining, patterns

MADE = random.Random(7)


def subsets(items, most=99):
    return chain.from_iterable(combinations(sorted(items), n) for n in range(1, min(most, len(items)) + 1))


def test_sequences_equal_brute_force(spark):
    rows = [(c, d, MADE.choice("abcd")) for c in range(9) for d in MADE.sample(range(6), 4) for _ in range(MADE.randint(1, 3))]
    rows += [*rows[:9], (None, 1, "a"), (1, None, "a"), (2, 1, None), (3, 1, ""), *((50, d, i) for d in range(4) for i in "abcd")]
    visits = {}
    for c, d, i in rows:
        if c is not None and d is not None and i:
            visits.setdefault(c, {}).setdefault(d, set()).add(i)
    followed = {}
    for customer, days in visits.items():
        ends = {()}
        for day in sorted(days):
            ends |= {(*pattern, step) for pattern in ends for step in subsets(days[day])}
        for pattern in ends:
            followed.setdefault(pattern, set()).add(customer)
    expected = {p: len(c) for p, c in followed.items() if len(p) > 1 and 10 * len(c) >= 6 * len(visits)}
    found = patterns.sequential_patterns(spark.createDataFrame(rows, "who int, day int, item string"), "who", "day", "item", "0.6").collect()
    assert len(found) == len(expected) and {tuple(map(tuple, r.pattern)): r.customers for r in found} == expected
    assert any(len(p) > 2 for p in expected) and any(len(s) > 1 for p in expected for s in p)


def test_profitable_sets_equal_brute_force(spark):
    rows = [(MADE.randrange(30), MADE.choice("abcdef"), MADE.choice((-40.0, -5.0, 3.0, 10.0, 60.0, None, float("nan"), float("inf")))) for _ in range(200)]
    orders, total = {}, 0.0
    for order, item, profit in rows:
        profit = profit if profit is not None and abs(profit) < 1e9 else 0.0
        total += max(profit, 0.0)
        basket = orders.setdefault(order, {})
        basket[item] = basket.get(item, 0.0) + profit
    found = {}
    for basket in orders.values():
        for items in subsets(basket):
            n, profit = found.get(items, (0, 0.0))
            found[items] = n + 1, profit + sum(basket[i] for i in items)
    expected = {items: x for items, x in found.items() if x[1] >= 0.01 * total}
    lines = spark.createDataFrame([*rows, (None, "a", 1e6), (1, None, 1e6), (1, "", 1e6)], "o int, item string, profit double")
    got = patterns.profitable_itemsets(lines, "o", "item", "profit", 0.01).collect()
    assert {tuple(r.items): (r.orders, pytest.approx(r.profit)) for r in got} == expected and len(expected) > 5
    assert patterns.profitable_itemsets(lines.where("profit < 0"), "o", "item", "profit").count() == 0


@pytest.fixture(scope="module")
def mined(spark):
    rows = [(o, i) for o in range(40) for i in {*MADE.choices("abcde", k=3), *("xy" if o % 3 else "")}]
    itemsets = mining.materialize(mining.frequent_itemsets(baskets.baskets(spark.createDataFrame(rows, "Order_ID int, Sub_Category string")), "0.05"))
    return itemsets, mining.materialize(mining.association_rules(itemsets, "0.1"))


def test_closed_sets_and_rules_equal_their_definition(mined):
    itemsets, rules = mined
    freq = {frozenset(r.items): r.freq for r in itemsets.collect()}
    closed = patterns.closed_itemsets(itemsets)
    kept = {frozenset(r.items): r.freq for r in closed.collect()}
    assert kept == {s: n for s, n in freq.items() if not any(s < t and n == m for t, m in freq.items())} and len(kept) < len(freq)
    assert all(n == max(m for t, m in kept.items() if s <= t) for s, n in freq.items())
    all_rules = [(frozenset(r.antecedent), frozenset(r.consequent), r.antecedent_freq, r.freq) for r in rules.collect()]
    expected = {(a, c) for a, c, n, m in all_rules if not any(
        x <= a and c <= y and (x, y) != (a, c) and (p, q) == (n, m) for x, y, p, q in all_rules)}
    found = [(frozenset(r.antecedent), frozenset(r.consequent)) for r in patterns.non_redundant_rules(rules, itemsets, closed).collect()]
    assert set(found) == expected and len(found) == len(expected) < len(all_rules)


def test_chances_equal_direct_sums():
    for baskets_, one, other, both in [(10, 4, 5, 3), (40, 20, 20, 0), (40, 30, 25, 15), (40, 30, 25, 16), (300, 100, 60, 55), (2000, 900, 1000, 300), (5000, 2500, 2500, 2400)]:
        sums = sum(comb(other, i) * comb(baskets_ - other, one - i) for i in range(both, min(one, other) + 1))
        exact = Fraction(sums, comb(baskets_, one))
        assert patterns.log10_chance(baskets_, one, other, both) == pytest.approx(log10(exact.numerator) - log10(exact.denominator), abs=1e-8)
        assert patterns.log10_chance(baskets_, one, other, both) == patterns.log10_chance(baskets_, other, one, both)


def test_significant_rules(spark, mined):
    found = patterns.significant_rules(mined[1]).collect()
    chances = sorted(patterns.log10_chance(r.baskets, r.antecedent_freq, r.consequent_freq, r.freq) for r in mined[1].collect())
    limit = max((p for i, p in enumerate(chances, 1) if 10**p <= i * 0.05 / len(chances)), default=-999)
    assert len(found) == sum(p <= limit for p in chances) > 0
    # Items that have nothing to do with each other give almost no rules.
    rows = [(o, i) for o in range(4000) for i in "abcdefghij" if MADE.random() < 0.3]
    itemsets = mining.frequent_itemsets(baskets.baskets(spark.createDataFrame(rows, "Order_ID int, Sub_Category string")), "0.02", max_len=3)
    assert patterns.significant_rules(mining.association_rules(itemsets, "0.01")).count() <= 10
    assert patterns.significant_rules(mined[1].where("false")).count() == 0


def test_only_patterns_with_frequent_parts_are_counted():
    tree = {(True, "a"): {(True, "b"): {}}, (True, "b"): {(True, "c"): {}}, (True, "c"): {}}
    for path, possible in (([(True, "a"), (True, "b")], {(True, "c")}), ([(True, "b"), (True, "c")], set())):
        assert set(patterns._possible(tree, path)) == possible
    visits = patterns.Purchases([["a"], ["b"], ["c", "d"]])
    counts = defaultdict(int)
    leaf = {"number": 5, "possible": patterns._possible(tree, [(True, "a"), (True, "b")])}
    visits.follow({(True, "a"): {(True, "b"): leaf}}, 2, counts)
    assert counts == {(5, (True, "c")): 1}
