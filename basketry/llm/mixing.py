"""Mix sources to target weights by whole documents, fitting each source's budget of words exactly.

Documents count by their exact length. For each source the lengths and their counts are fitted to
the budget, by bounded-knapsack dynamic programming over what a proportional choice leaves open; a
seeded order then picks the documents of each length.
"""

from __future__ import annotations

import zlib
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.ranks import add_ranks
from basketry.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
EXACT_BUDGET = 1 << 15


def fill(target: float, weights: list[float], limits: list[float]) -> list[float]:
    """Share ``target`` by weight; what exceeds a limit is shared again among the others."""
    shares, open_, left = [0.0] * len(weights), set(range(len(weights))), target
    while open_:
        unit = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if unit * weights[i] > limits[i]}
        for i in over or open_:
            shares[i] = float(limits[i]) if over else unit * weights[i]
        if not over:
            break
        left -= sum(limits[i] for i in over)
        open_ -= over
    return shares


def best_subset(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many of each length to take so that their sum is as close below ``budget`` as can be.

    The bits of a number mark the sums that can be reached; each step adds a length up to twice as
    often as the last one, until all are in or the budget is met.
    """
    full = (1 << (budget + 1)) - 1
    reach, steps = 1, []
    for i, (length, count) in enumerate(zip(lengths, counts, strict=True)):
        count, times = min(count, budget // length), 1
        while count and not reach >> budget & 1:
            times = min(times, count)
            steps.append((reach, i, times))
            reach |= reach << (times * length) & full
            count, times = count - times, 2 * times
    taken, total = [0] * len(lengths), reach.bit_length() - 1
    for before, i, times in reversed(steps):
        if not before >> total & 1:
            taken[i] += times
            total -= times * lengths[i]
    return taken


def equal_shares(counts: list[int], budget: int, total: int, seed: int) -> list[int]:
    """The share ``budget / total`` of each count, rounded so that the shares of any stretch of counts add up.

    What is cut off one count is carried to the next; the seed decides what the first begins with.
    """
    carried = zlib.crc32(str(seed).encode()) % total
    ends = [(so_far * budget + carried) // total for so_far in accumulate(counts, initial=0)]
    return [end - start for start, end in pairwise(ends)]


def fit(lengths: list[int], counts: list[int], budget: int, seed: int = 0) -> list[int]:
    """How many documents of each length, ascending, to take so that their words come to ``budget``.

    An equal share of every length keeps the source's make-up. If that is too much, one of the shortest
    that make up for it goes. The rest is filled from the longest down to a bounded remainder, which is
    fitted exactly. If one more document of the shortest length left brings the sum closer, it goes over by that.
    """
    total = sum(size * n for size, n in zip(lengths, counts, strict=True))
    taken = equal_shares(counts, budget, total, seed)
    left = budget - sum(size * n for size, n in zip(lengths, taken, strict=True))
    while left < 0:
        some = [i for i, n in enumerate(taken) if n]
        i = next((i for i in some if lengths[i] >= -left), some[-1])
        taken[i] -= 1
        left += lengths[i]
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        if left <= EXACT_BUDGET:
            break
        more = min(counts[i] - taken[i], (left - EXACT_BUDGET // 2) // lengths[i])
        taken[i] += more
        left -= more * lengths[i]
    rest = [i for i in order if counts[i] > taken[i]]
    small = [i for i in rest if lengths[i] <= left] if left <= EXACT_BUDGET else []
    for i, more in zip(small, best_subset([lengths[i] for i in small], [counts[i] - taken[i] for i in small], left) if small else [],
                       strict=True):
        taken[i] += more
        left -= more * lengths[i]
    last = next((i for i in reversed(order) if counts[i] > taken[i]), None)
    if last is not None and lengths[last] - left < left:
        taken[last] += 1
    return taken


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> dict[str | None, float]:
    """Words to take from each source: sources by code point, null last, weigh ``weights`` in turn."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    shares = fill(sum(sizes.values()), [weights[i % len(weights)] for i in range(len(names))], [most * sizes[n] for n in names])
    return dict(zip(names, shares, strict=True))


def mix(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id_col``, ``size`` (words), ``source_size``, ``target`` and ``copies`` of every document.

    The mix takes as many words as ``docs`` has. A source gives whole passes over its documents and,
    for the rest of its target, a seeded choice that fits it; no document is taken more than ``most``
    times. Documents without words are never taken. Runs on the same rows agree. One number for each
    source reaches the driver, and one source's distinct lengths are fitted in one task.
    """
    key = F.coalesce(F.concat(F.lit("="), source_col), F.lit(""))  # null and '' stay apart
    sized = stored(docs.select(id_col, key.alias("origin"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "mixing")
    sizes = {row.origin[1:] if row.origin else None: row.words for row in sized.groupBy("origin").agg(F.sum("size").alias("words")).collect()}
    goals = targets(sizes, weights, most)
    table = [("" if name is None else f"={name}", sizes[name], goals[name]) for name in sizes]
    goals_df = docs.sparkSession.createDataFrame(table, "origin string, source_size bigint, target double")

    def fitted(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("size")
        size, goal = int(groups.source_size.iloc[0]), round(groups.target.iloc[0])
        passes, budget = divmod(goal, size)
        picked = fit(groups["size"].tolist(), groups.n.tolist(), budget, seed) if budget else 0
        return groups.assign(passes=passes, picked=picked)[["origin", "size", "passes", "picked"]]

    lengths = sized.where("size > 0").groupBy("origin", "size").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(goals_df), "origin")
    plan = lengths.groupBy("origin").applyInPandas(fitted, "origin string, size bigint, passes bigint, picked bigint")
    numbered = add_ranks(sized.withColumn("kind", F.struct("origin", "size")), "kind", F.xxhash64(F.lit(seed), id_col), [id_col], "number")
    copies = F.coalesce(F.col("passes") + (F.col("number") < F.col("picked")).cast("long"), F.lit(0))
    return (numbered.drop("kind").join(plan, ["origin", "size"], "left").join(F.broadcast(goals_df), "origin")
            .select(id_col, "size", "source_size", "target", copies.alias("copies")))


def mixed_documents(docs: DataFrame, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them, columns as they are.

    Rows that share an id, or have none, are taken equally often: as often as the most taken of them.
    """
    taken = mix(docs, seed, id_col=id_col).groupBy(F.col(id_col).alias("_taken")).agg(F.max("copies").alias("_copies"))
    rows = docs.join(taken.where("_copies > 0"), docs[id_col].eqNullSafe(taken["_taken"]))
    return rows.select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")).drop("_copy")
