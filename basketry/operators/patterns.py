"""Patterns beyond frequent itemsets: purchase sequences, profitable sets, closed sets and significant rules.

All of them grow patterns level by level with aggregations and joins on keys. Each level is written to
the shared folder, so that a lost executor costs one level at most.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterator
from fractions import Fraction
from functools import reduce
from math import lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.mining import materialize, meets


# A step of growth: whether the item begins a new step of the pattern, and the item.
Growth = tuple[bool, str]


class Purchases:
    """One customer's visits in order, to follow patterns through them."""

    def __init__(self, visits: list[list[str]]):
        self.visits = [frozenset(items) for items in visits]
        self.places: dict[str, list[int]] = {}
        for place, items in enumerate(self.visits):
            for item in items:
                self.places.setdefault(item, []).append(place)

    def first(self, items: frozenset[str], after: int) -> int | None:
        """The first visit behind ``after`` with all of ``items``."""
        least = min((self.places.get(item, []) for item in items), key=len)
        return next((at for at in least[bisect_right(least, after) :] if items <= self.visits[at]), None)

    def growths(self, step: frozenset[str], before: int, at: int) -> Iterator[Growth]:
        """What can follow a pattern with this last step, if the step before it ended at ``before`` and this one at ``at``."""
        for item, places in self.places.items():
            if places[-1] > at:
                yield True, item
        if step:
            greatest = max(step)
            places = self.places[greatest]
            wider = {item for place in places[bisect_right(places, before) :] if step <= self.visits[place] for item in self.visits[place] if item > greatest}
            for item in wider:
                yield False, item

    def follow(self, tree: dict, depth: int, counts: dict[tuple[int, Growth], int], step: frozenset[str] = frozenset(), before: int = -1, at: int = -1) -> None:
        """Count the growths of all patterns of ``depth`` items that the customer follows, with the patterns' numbers."""
        if depth == 0:
            number, possible = tree["number"], tree["possible"]
            for growth in self.growths(step, before, at):
                if possible is None or growth in possible:
                    counts[number, growth] += 1
            return
        for growth, longer in tree.items():
            new, item = growth
            since = at if new else before
            places = self.places.get(item)
            if places is None or places[-1] <= since:
                continue
            if new:
                self.follow(longer, depth - 1, counts, frozenset((item,)), since, places[bisect_right(places, since)])
                continue
            place = self.first(items := step | {item}, since)
            if place is not None:
                self.follow(longer, depth - 1, counts, items, since, place)


def _possible(tree: dict, path: list[Growth]) -> Collection[Growth]:
    """The growths that also continue the pattern without its first item often enough; no others can be frequent."""
    if len(path) == 1:
        return {(new, item) for _, item in tree for new in (True, False)}
    for growth in ((True, path[1][1]), *path[2:]):
        tree = tree[growth]
    return tree


def sequential_patterns(purchases: DataFrame, customer: str, day: str, item: str, min_support: float | str | Fraction = "0.05",
                        max_patterns: int = 1_000_000) -> DataFrame:
    """Sequences of two or more steps that enough customers follow: ``pattern``, ``customers``, ``support``.

    A step is a set of items bought on one day, and each step lies on a later day than the one before.
    Rows with a null, or an empty item, don't count. Patterns grow by one item at a time, either in a new
    step or, if it is greater than all others there, in the last one. For what can follow a pattern only a
    customer's earliest match of it matters. Each task counts the growths that its customers allow, so only one
    number for each goes through a shuffle, and a customer with a large share of all rows counts as any other.
    The frequent patterns reach all tasks; more than ``max_patterns`` of one length are an error.
    """
    spark = purchases.sparkSession
    rows = purchases.where(F.col(customer).isNotNull() & F.col(day).isNotNull() & (F.col(item) != ""))
    visits = rows.groupBy(F.col(customer).alias("customer"), F.col(day).alias("day")).agg(F.collect_set(item).alias("items"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("day", "items"))), lambda visit: visit["items"])
    histories = materialize(visits.groupBy("customer").agg(ordered.alias("visits")).select("visits"))
    everyone = histories.count()
    # Histories are small files that take long to follow, so all cores get their share of them.
    histories = histories.repartition(4 * spark.sparkContext.defaultParallelism)
    tree: dict = {"number": 0, "possible": None}
    leaves, found, depth = [(tree, [], [])], [], 0
    while leaves:
        def count(batches: Iterator[pa.RecordBatch], tree: dict = tree, depth: int = depth) -> Iterator[pa.RecordBatch]:
            counts: dict[tuple[int, Growth], int] = defaultdict(int)
            for batch in batches:
                for history in batch.column("visits").to_pylist():
                    Purchases(history).follow(tree, depth, counts)
            numbers = [(number, new, item, n) for (number, (new, item)), n in counts.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("number", "new", "item", "n"), row, strict=True)) for row in numbers], pa.schema(
                [("number", pa.int64()), ("new", pa.bool_()), ("item", pa.string()), ("n", pa.int64())]))

        counts = histories.mapInArrow(count, "number bigint, new boolean, item string, n bigint").groupBy("number", "new", "item").agg(F.sum("n").alias("customers"))
        frequent = counts.where(meets(F.col("customers"), F.lit(everyone), min_support)).limit(max_patterns + 1).collect()
        if len(frequent) > max_patterns:
            raise ValueError(f"more than {max_patterns} patterns of {depth + 1} items; raise min_support")
        grown = []
        for row in frequent:
            node, pattern, path = leaves[row.number]
            steps = [*pattern, [row.item]] if row.new else [*pattern[:-1], [*pattern[-1], row.item]]
            node[row.new, row.item] = longer = {"number": len(grown)}
            grown.append((longer, steps, [*path, (row.new, row.item)]))
            if len(steps) > 1:
                found.append((steps, row.customers, row.customers / everyone))
        for node, *_ in leaves:
            del node["number"], node["possible"]
        for node, _, path in grown:
            node["possible"] = _possible(tree, path)
        leaves, depth = grown, depth + 1
    return spark.createDataFrame(found, "pattern array<array<string>>, customers bigint, support double")


def profitable_itemsets(lines: DataFrame, order: str, item: str, profit: str, min_share: float = 0.005) -> DataFrame:
    """Item sets that earn at least ``min_share`` of all profit made: ``items``, ``orders``, ``profit``, ``share``.

    A set earns what its items bring in the orders that hold all of them, losses included, so a subset
    may earn less than the set. Sets grow by greater items. No extension of a set can earn more than, over its
    orders, its own profit and the gains of all greater items; sets for which this is too little are
    not extended. Rows without order or item don't count, and a profit that is no finite number is 0.
    """
    amount = F.col(profit)
    finite = F.when(amount.isNull() | F.isnan(amount) | (F.abs(amount) == float("inf")), 0.0).otherwise(amount)
    rows = lines.where(F.col(order).isNotNull() & (F.col(item) != "")).select(F.col(order).alias("order"), F.col(item).alias("item"), finite.alias("profit"))
    sums = rows.groupBy("order", "item").agg(F.sum("profit").alias("profit"), F.sum(F.greatest("profit", F.lit(0.0))).alias("gains"))
    baskets = materialize(sums.groupBy("order").agg(
        F.array_sort(F.collect_list(F.struct("item", "profit"))).alias("basket"), F.sum("gains").alias("gains")).drop("order"))
    total = baskets.agg(F.sum("gains")).first()[0] or 0.0
    least = min_share * total
    state = baskets.select("basket", F.lit(0).alias("at"), F.array().cast("array<string>").alias("items"), F.lit(0.0).alias("profit"))
    levels: list[DataFrame] = []
    while True:
        after = F.slice("basket", F.col("at") + 1, F.size("basket"))
        longer = state.select("basket", "at", "items", "profit", F.posexplode(after).alias("place", "next"))
        longer = longer.select("basket", (F.col("at") + F.col("place") + 1).alias("at"), F.concat("items", F.array("next.item")).alias("items"),
                               (F.col("profit") + F.col("next.profit")).alias("profit"))
        gains = F.aggregate(F.slice("basket", F.col("at") + 1, F.size("basket")), F.lit(0.0), lambda sum_, x: sum_ + F.greatest(x["profit"], F.lit(0.0)))
        longer = materialize(longer.withColumn("most", F.greatest(F.col("profit") + gains, F.lit(0.0))))
        sets = materialize(longer.groupBy("items").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("profit").alias("profit"), F.sum("most").alias("most")))
        levels.append(sets.where(F.col("profit") >= least) if total else sets.where(F.lit(False)))
        # Sums in another order may differ in their last digits.
        promising = sets.where(F.col("most") >= least * (1 - 1e-9)).select("items")
        if not total or promising.isEmpty():
            break
        state = longer.join(promising, "items", "left_semi")
    return reduce(DataFrame.union, levels).select("items", "orders", "profit", (F.col("profit") / total if total else F.lit(0.0)).alias("share"))


def _one_smaller(itemsets: DataFrame) -> DataFrame:
    """Each itemset's ``subset`` without one of its items, beside its own items and frequency."""
    smaller = F.transform("items", lambda item: F.array_remove("items", item))
    return itemsets.where(F.size("items") > 1).select("items", "freq", F.explode(smaller).alias("subset"))


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """The itemsets that no larger one with the same frequency contains.

    The frequency of every frequent itemset is the highest of the closed ones that contain it.
    """
    larger = _one_smaller(itemsets).select(F.col("subset").alias("items"), "freq")
    return itemsets.join(larger, ["items", "freq"], "left_anti")


def non_redundant_rules(rules: DataFrame, itemsets: DataFrame, closed: DataFrame) -> DataFrame:
    """The rules that no other rule implies with the same numbers of baskets.

    Another rule implies A -> C if it needs no more items than A and gives at least C. There is one just if
    an item of A can go without a change of its frequency, or one can join C without a change of the frequency of
    both sides; that is, unless A has no equally frequent part and A and C together are closed.
    """
    parts = _one_smaller(itemsets).join(itemsets.select(F.col("items").alias("subset"), "freq"), ["subset", "freq"], "left_semi")
    reducible = parts.select(F.col("items").alias("antecedent")).distinct()
    both = rules.withColumn("items", F.array_sort(F.concat("antecedent", "consequent")))
    return both.join(reducible, "antecedent", "left_anti").join(closed.select("items"), "items", "left_semi").drop("items")


def _log_choose(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def log10_chance(baskets: int, one: int, other: int, both: int) -> float:
    """log10 of the chance that ``one`` baskets drawn at random hold at least ``both`` of ``other`` given ones."""
    one, other = sorted((one, other))
    if both <= max(0, one + other - baskets):
        return 0.0
    first = _log_choose(other, both) + _log_choose(baskets - other, one - both) - _log_choose(baskets, one)
    total, last, at = 1.0, 0.0, both
    while at < one:
        i = np.arange(at, min(one, at + 4096), dtype=float)
        terms = last + np.cumsum(np.log((one - i) * (other - i) / ((i + 1) * (baskets - one - other + i + 1))))
        peak = max(0.0, float(terms.max()))
        if peak > 600:  # the sum would leave the range of doubles: go on from the greatest term
            first, terms, total = first + peak, terms - peak, total * np.exp(-peak)
        total += float(np.exp(terms).sum())
        last, at = float(terms[-1]), at + len(i)
        if last < log(total) - 45 and (len(terms) == 1 or terms[-1] < terms[-2]):
            break
    return min(0.0, (first + log(total)) / log(10))


def significant_rules(rules: DataFrame, false_rate: float = 0.05) -> DataFrame:
    """``rules`` whose sides meet more often than chance explains, with ``log10_p`` of Fisher's exact test.

    Of the kept rules about ``false_rate`` may be chance finds (Benjamini and Hochberg's procedure over all rules).
    """

    def test(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            numbers = frame[["baskets", "antecedent_freq", "consequent_freq", "freq"]].itertuples(index=False)
            yield frame.assign(log10_p=[log10_chance(*map(int, row)) for row in numbers])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rules.schema)
    tested = materialize(rules.mapInPandas(test, f"{kinds}, log10_p double"))
    # Rules with equal chances share a place; their number is that of the last of them.
    places = tested.groupBy("log10_p").agg(F.count(F.lit(1)).alias("n"))
    places = places.withColumn("place", F.sum("n").over(Window.orderBy("log10_p")))
    limit = places.where(F.col("log10_p") <= F.log10(F.col("place") * false_rate / tested.count())).agg(F.max("log10_p")).first()[0] if not tested.isEmpty() else None
    return tested.where(F.lit(False) if limit is None else F.col("log10_p") <= limit)
