"""Baskets: one row per order with the set of items bought, and the reports built on them.

Every basket is reduced to its distinct items map-side (``collect_set`` is a partial aggregate),
so the shuffle on the order key moves at most one entry per (order, item) and per task, and a
hot order key (such as the null order) is bounded by the vocabulary, not by its row count.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_KEY = "Order_ID"
ITEM_COLUMN = "Sub_Category"

# Widest one-hot matrix that is built; a vocabulary beyond it is an error, not a truncation.
MAX_ONE_HOT_COLUMNS = 4096


def basket_strings(rows: DataFrame, key: str = ORDER_KEY, item: str = ITEM_COLUMN, sep: str = " ") -> DataFrame:
    """One row per order: its non-null item values, repeats kept, sorted and joined with ``sep``.

    Rows are first counted per (order, value), so repeats travel through the shuffle as counts.
    An order whose values are all null gets the empty string.
    """
    counted = rows.groupBy(key, item).agg(F.count(F.lit(1)).alias("n"))
    entry = F.when(F.col(item).isNotNull(), F.struct(F.col(item).alias("v"), F.col("n")))
    per_order = counted.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("vn"))
    repeated = F.flatten(F.transform(F.col("vn"), lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    return per_order.select(key, F.array_join(repeated, sep).alias("Product_Basket"))


def _items_column(item: Column, split_on: str | None) -> Column:
    """The item values of one row as an array (split at ``split_on`` when given)."""
    if split_on is None:
        return F.array(item)
    return F.split(item, _regex_literal(split_on))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def baskets(
    rows: DataFrame,
    key: str = ORDER_KEY,
    item: str | Column = ITEM_COLUMN,
    split_on: str | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """One basket per (groups, order): the distinct non-null, non-empty items, sorted by code point.

    With ``split_on`` every value is split at that separator and each non-empty piece is an item.
    An order whose values are all null or empty keeps an empty basket. Null order keys form one
    basket. Columns: ``*group_cols, key, items, n_items``.
    """
    item_col = F.col(item) if isinstance(item, str) else item
    keys = [*group_cols, key]
    pieces = rows.select(*keys, F.explode_outer(_items_column(item_col, split_on)).alias("_item"))
    kept = F.when(F.col("_item") != F.lit(""), F.col("_item"))
    grouped = pieces.groupBy(*keys).agg(F.array_sort(F.collect_set(kept)).alias("items"))
    return grouped.select(*keys, "items", F.size("items").alias("n_items"))


def normalized_item(value: Column) -> Column:
    """``value`` without outer white space of any kind and without differences of letter case."""
    blank = r"[\s\x{85}\x{1C}-\x{1F}\p{Z}]+"
    trimmed = F.regexp_replace(value, f"^{blank}|{blank}$", "")
    return F.when(trimmed.rlike(r"^\p{ASCII}*\z"), F.lower(trimmed)).otherwise(folded(trimmed))


@lru_cache(maxsize=1)
def case_foldings() -> dict[str, str]:
    """What full Unicode case folding makes of each character that it changes."""
    characters = map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1)))
    return {character: character.casefold() for character in characters if character.casefold() != character}


def folded(value: Column) -> Column:
    """``value`` under full Unicode case folding, in which a character may become several."""
    single = {character: fold for character, fold in case_foldings().items() if len(fold) == 1}
    value = F.translate(value, "".join(single), "".join(single.values()))
    several = {character: fold for character, fold in case_foldings().items() if len(fold) > 1}
    return reduce(lambda text, character: F.replace(text, F.lit(character), F.lit(several[character])), several, value)


def follow_ups(lines: DataFrame, customer: str, item: str, day: str) -> DataFrame:
    """For every pair of items, the customers who buy ``next_item`` on a later day than ``first_item``.

    Rows with a null in any of the three columns, or an empty item, don't count. A customer's days
    shrink to the first and last for each item before items are paired, so a customer with a large
    share of all rows brings no more pairs than others.
    """
    spans = lines.where(F.col(customer).isNotNull() & F.col(day).isNotNull() & (F.col(item) != "")).groupBy(
        F.col(customer).alias("customer"), F.col(item).alias("item")).agg(F.min(day).alias("first"), F.max(day).alias("last"))
    buyers = spans.groupBy("item").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = spans.select(F.count_distinct("customer")).scalar()
    first = spans.select("customer", F.col("item").alias("first_item"), "first")
    later = spans.select("customer", F.col("item").alias("next_item"), "last")
    pairs = first.join(later, "customer").where("last > first").groupBy("first_item", "next_item").agg(F.count(F.lit(1)).alias("customers"))
    pairs = pairs.join(buyers.toDF("first_item", "first_buyers"), "first_item").join(buyers.toDF("next_item", "next_buyers"), "next_item")
    confidence = F.col("customers") / F.col("first_buyers")
    return pairs.select("first_item", "next_item", "customers", (F.col("customers") / everyone).alias("support"),
                        confidence.alias("confidence"), (confidence / (F.col("next_buyers") / everyone)).alias("lift"))


def total_baskets(baskets_df: DataFrame) -> Column:
    """The number of baskets as a scalar subquery column (evaluated once per query)."""
    return baskets_df.select(F.count(F.lit(1))).scalar()


def distinct_names(names: Sequence[str], taken: set[str]) -> list[str]:
    """The names, numbered where they would equal a taken or an earlier one but for case."""
    # Names that need no number keep theirs, whatever the order.
    used, free, found = set(taken), {name.lower() for name in names}, []
    for name in names:
        chosen, number = name, 1
        while chosen.lower() in used or (number > 1 and chosen.lower() in free):
            number += 1
            chosen = f"{name}_{number}"
        used.add(chosen.lower())
        found.append(chosen)
    return found


def one_hot(baskets_df: DataFrame, key: str = ORDER_KEY, vocabulary: Sequence[str] | None = None,
            max_columns: int = MAX_ONE_HOT_COLUMNS) -> DataFrame:
    """One boolean column per vocabulary item, in sorted order, beside each basket's key.

    Columns bear their item's name. Spark takes names that differ only in case for the same, so the
    second such item gets ``_2`` behind its name, the third ``_3``, and so on.

    Without ``vocabulary`` the distinct items are computed first (one small aggregate reaches the
    driver); more than ``max_columns`` items is an error rather than a silently cut matrix.
    """
    if vocabulary is None:
        found = (
            baskets_df.select(F.explode("items").alias("item")).distinct().orderBy("item").limit(max_columns + 1)
        )
        vocabulary = [r["item"] for r in found.collect()]
    vocabulary = sorted(set(vocabulary))
    if len(vocabulary) > max_columns:
        raise ValueError(f"vocabulary of {len(vocabulary)}+ items exceeds the one-hot limit of {max_columns}")
    names = distinct_names(vocabulary, {key.lower()})
    flags = [F.array_contains("items", F.lit(v)).alias(name) for v, name in zip(vocabulary, names, strict=True)]
    return baskets_df.select(key, *flags)


def basket_profile(baskets_df: DataFrame) -> DataFrame:
    """One row per item: baskets holding it and the total basket count (equal on every row)."""
    per_item = baskets_df.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("baskets_with_item")
    )
    return per_item.select(
        "item",
        F.col("baskets_with_item").cast("bigint"),
        total_baskets(baskets_df).cast("bigint").alias("total_baskets"),
    )


def basket_size_distribution(baskets_df: DataFrame) -> DataFrame:
    """One row per basket size that occurs: its basket count and share of all baskets."""
    per_size = baskets_df.groupBy("n_items").agg(F.count(F.lit(1)).alias("baskets"))
    return per_size.select(
        F.col("n_items").cast("int"),
        F.col("baskets").cast("bigint"),
        (F.col("baskets") / total_baskets(baskets_df)).alias("share"),
    )


def item_pairs(baskets_df: DataFrame) -> DataFrame:
    """Co-occurrence of every pair of distinct items: baskets holding both, support and lift.

    Pairs are formed from each basket's distinct items (its size is bounded by the vocabulary, not
    by its row count) and counted with a map-side partial aggregate.
    """
    n = total_baskets(baskets_df)
    singles = baskets_df.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("f"))
    pairs = (
        baskets_df.where(F.size("items") > 1)
        .select("items", F.posexplode("items").alias("i", "item_a"))
        .select(
            "item_a",
            F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("item_b"),
        )
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("baskets_both"))
    )
    a = singles.select(F.col("item").alias("item_a"), F.col("f").alias("fa"))
    b = singles.select(F.col("item").alias("item_b"), F.col("f").alias("fb"))
    joined = pairs.join(a, "item_a").join(b, "item_b")
    support = F.col("baskets_both") / n
    lift = support / ((F.col("fa") / n) * (F.col("fb") / n))
    return joined.select(
        "item_a", "item_b", F.col("baskets_both").cast("bigint"), support.alias("support"), lift.alias("lift")
    )


def _bronze_cte() -> str:
    from basketry.operators.clean import BRONZE_CLEAN_SQL

    return f"bronze AS ({BRONZE_CLEAN_SQL})"


_BASKETS_CTE = """
baskets AS (
  SELECT "Order_ID",
         list_sort(list_distinct(list("Sub_Category") FILTER (WHERE "Sub_Category" IS NOT NULL AND "Sub_Category" <> '')))
           AS items
  FROM bronze GROUP BY "Order_ID"
)
"""

# Independent SQL (DuckDB) for the basket strings of the Bronze rows.
BASKET_STRINGS_SQL = f"""
WITH {_bronze_cte()}
SELECT "Order_ID",
       COALESCE(array_to_string(list_sort(list("Sub_Category") FILTER (WHERE "Sub_Category" IS NOT NULL)), ' '), '')
         AS "Product_Basket"
FROM bronze GROUP BY "Order_ID"
"""

# Independent SQL (DuckDB) for whole-value baskets.
BASKET_ITEMS_SQL = f"""
WITH {_bronze_cte()}, {_BASKETS_CTE}
SELECT "Order_ID", COALESCE(items, []) AS items, CAST(len(COALESCE(items, [])) AS INTEGER) AS n_items FROM baskets
"""

# Independent SQL (DuckDB) for word baskets (values split at single spaces).
BASKET_ITEMS_SPLIT_SQL = f"""
WITH {_bronze_cte()},
words AS (
  SELECT "Order_ID", unnest(CASE WHEN "Sub_Category" IS NULL THEN [NULL] ELSE string_split("Sub_Category", ' ') END) AS w
  FROM bronze
)
SELECT "Order_ID", COALESCE(list_sort(list_distinct(list(w) FILTER (WHERE w IS NOT NULL AND w <> ''))), []) AS items,
       CAST(len(COALESCE(list_sort(list_distinct(list(w) FILTER (WHERE w IS NOT NULL AND w <> ''))), [])) AS INTEGER)
         AS n_items
FROM words GROUP BY "Order_ID"
"""

# Independent SQL (DuckDB) for the item vocabulary profile.
BASKET_PROFILE_SQL = f"""
WITH {_bronze_cte()}, {_BASKETS_CTE}
SELECT item, CAST(count(*) AS BIGINT) AS baskets_with_item, CAST((SELECT count(*) FROM baskets) AS BIGINT) AS total_baskets
FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item
"""

# Independent SQL (DuckDB) for the basket size distribution.
BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_bronze_cte()}, {_BASKETS_CTE}
SELECT CAST(len(COALESCE(items, [])) AS INTEGER) AS n_items, CAST(count(*) AS BIGINT) AS baskets,
       count(*) / (SELECT count(*) FROM baskets) AS share
FROM baskets GROUP BY 1
"""

# Independent SQL (DuckDB) for item pair co-occurrence.
ITEM_COOCCURRENCE_PAIRS_SQL = f"""
WITH {_bronze_cte()}, {_BASKETS_CTE},
n AS (SELECT count(*) AS n FROM baskets),
bi AS (SELECT "Order_ID", unnest(items) AS item FROM baskets),
singles AS (SELECT item, count(*) AS f FROM bi GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS both_n
  FROM bi a JOIN bi b ON a."Order_ID" IS NOT DISTINCT FROM b."Order_ID" AND a.item < b.item
  GROUP BY 1, 2
)
SELECT item_a, item_b, CAST(both_n AS BIGINT) AS baskets_both, both_n / n.n AS support,
       (both_n / n.n) / ((sa.f / n.n) * (sb.f / n.n)) AS lift
FROM pairs, n, singles sa, singles sb WHERE sa.item = item_a AND sb.item = item_b
"""
