"""Frequent itemsets, association rules and rule measures, mined on the cluster.

``frequent_itemsets`` is a level-wise (Apriori) miner written as Spark aggregations:

1. Count every item per group; keep those whose count ``f`` meets ``f / N >= min_support``, tested
   in exact integer arithmetic (``f * q >= N * p`` for ``min_support = p / q``), so a set exactly at
   the threshold is kept whatever floating point would say.
2. Reduce every basket to its frequent items and collapse identical reduced baskets into one row
   with a weight. Retail baskets repeat a lot, so this shrinks the data and removes key skew.
3. Level ``k`` extends each frequent ``(k-1)``-set found in a reduced basket by every larger item of
   that basket, sums the weights per candidate (a map-side partial aggregate, so a hot itemset is
   combined before the shuffle), and keeps the frequent ones. Only rows of frequent sets feed the
   next level. Levels stop when nothing is frequent or ``max_len`` is reached.

Each level's frequent sets are written to the shared folder (``spark.checkpoint.dir``) and read
back, so the result does not depend on cached data and survives executor loss. Grouped mining (one rule set per
region, segment or month) is the same plan with the group columns added to every key; there is no
loop over groups.

Rules split each frequent set of ``n`` items by the bitmasks ``1 .. 2^n - 2`` and look the two
sides up in the itemset table with equi-joins; every subset of a frequent set is frequent, so no
lookup misses.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schemas import GOLD_COLUMNS, RULE_MEASURES
from basketry.session import shared_dir

DEFAULT_MIN_SUPPORT = "0.005"
DEFAULT_MIN_CONFIDENCE = "0.05"

# Widest frequent set that is split into rules: 2^n - 2 rules per set grows too fast beyond it.
MAX_RULE_ITEMSET = 24


def ratio(threshold: float | str | Fraction) -> tuple[int, int]:
    """A threshold as an exact fraction ``(p, q)``; floats are read by their shortest decimal form."""
    value = threshold if isinstance(threshold, Fraction) else Fraction(str(threshold))
    if value < 0:
        raise ValueError(f"threshold must not be negative: {threshold}")
    return value.numerator, value.denominator


def meets(count: Column, total: Column, threshold: float | str | Fraction) -> Column:
    """``count / total >= threshold`` in exact integer arithmetic."""
    p, q = ratio(threshold)
    return count.cast("decimal(38,0)") * F.lit(q) >= total.cast("decimal(38,0)") * F.lit(p)


def _join_on_groups(left: DataFrame, right: DataFrame, group_cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the group columns with null matching null; the right side's copies are dropped."""
    renamed = right
    for c in group_cols:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = None
    for c in group_cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{c}" for c in group_cols]) if how not in ("left_semi", "left_anti") else joined


def basket_totals(baskets_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame | int:
    """Basket count ``N``: one number without groups, else a materialized table of one row per group."""
    if not group_cols:
        return baskets_df.count()
    return _materialize(baskets_df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")))


def with_basket_total(df: DataFrame, totals: DataFrame | int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each row's group basket count ``_n`` from ``basket_totals``."""
    if not group_cols:
        return df.withColumn("_n", F.lit(int(totals)).cast("bigint"))
    return _join_on_groups(df, totals, group_cols)


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result below the shared folder and read it back, cutting its lineage.

    One write job; the files survive the loss of the executors that computed them, unlike a cache.
    """
    path = f"{shared_dir(df.sparkSession)}/basketry/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_materialize = materialize


def frequent_itemsets(
    baskets_df: DataFrame,
    min_support: float | str | Fraction = DEFAULT_MIN_SUPPORT,
    max_len: int | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Every item set with basket support ``>= min_support`` (per group when ``group_cols`` given).

    ``baskets_df`` has ``items`` (distinct, sorted) and the group columns; every row is a basket and
    counts in ``N``, empty ones included. Returns ``*group_cols, items, freq, support, baskets``
    where ``baskets`` is the group's ``N``.
    """
    g = list(group_cols)
    source = baskets_df.select(*g, "items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = basket_totals(source, g)
        return _mine_levels(source, totals, g, min_support, max_len)
    finally:
        source.unpersist()


def _mine_levels(source: DataFrame, totals: DataFrame, g: list[str], min_support, max_len) -> DataFrame:
    item_rows = source.select(*g, F.explode("items").alias("item"))
    singles = item_rows.groupBy(*g, "item").agg(F.count(F.lit(1)).alias("freq"))
    singles = with_basket_total(singles, totals, g)
    level = _materialize(
        singles.where(meets(F.col("freq"), F.col("_n"), min_support)).select(
            *g, F.array("item").alias("items"), F.col("freq").cast("bigint").alias("freq"), "_n"
        )
    )
    levels = [level]
    if max_len is not None and max_len <= 1:
        return _finish(levels, g)

    # Reduce baskets to their frequent items and collapse equal reductions into weighted rows.
    frequent_items = level.groupBy(*g).agg(F.collect_set(F.element_at("items", 1)).alias("_fi"))
    if g:
        reduced = _join_on_groups(source, frequent_items, g)
    else:
        reduced = source.withColumn("_fi", frequent_items.select("_fi").scalar())
    reduced = reduced.select(*g, F.array_intersect("items", "_fi").alias("basket")).where(F.size("basket") > 1)
    weighted = reduced.groupBy(*g, "basket").agg(F.count(F.lit(1)).alias("w"))
    state = weighted.select(*g, "basket", "w", F.explode("basket").alias("x")).select(
        *g, "basket", "w", F.array("x").alias("items")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    k = 1
    previous: DataFrame | None = None
    while max_len is None or k < max_len:
        k += 1
        extended = state.select(
            *g, "basket", "w", "items",
            F.explode(F.filter("basket", lambda y: y > F.element_at(F.col("items"), -1))).alias("y"),
        ).select(*g, "basket", "w", F.concat("items", F.array("y")).alias("items"))
        counts = extended.groupBy(*g, "items").agg(F.sum("w").cast("bigint").alias("freq"))
        counts = with_basket_total(counts, totals, g)
        level = _materialize(counts.where(meets(F.col("freq"), F.col("_n"), min_support)))
        if previous is not None:
            previous.unpersist()
        if level.isEmpty():
            break
        levels.append(level)
        previous = state
        keys = level.select(*g, "items")
        if g:
            state = _join_on_groups(extended, keys, g + ["items"], "left_semi")
        else:
            state = extended.join(keys, ["items"], "left_semi")
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
    state.unpersist()
    if previous is not None:
        previous.unpersist()
    return _finish(levels, g)


def _finish(levels: list[DataFrame], g: list[str]) -> DataFrame:
    out = levels[0]
    for extra in levels[1:]:
        out = out.unionByName(extra)
    return out.select(
        *g, "items", "freq", (F.col("freq") / F.col("_n")).alias("support"), F.col("_n").alias("baskets")
    )


def association_rules(
    itemsets: DataFrame,
    min_confidence: float | str | Fraction = DEFAULT_MIN_CONFIDENCE,
    group_cols: Sequence[str] = (),
    max_itemset: int = MAX_RULE_ITEMSET,
) -> DataFrame:
    """Every rule ``A -> C`` of a frequent set ``S = A + C`` with confidence ``>= min_confidence``.

    ``C`` may hold several items. Returns ``*group_cols, antecedent, consequent, freq,
    antecedent_freq, consequent_freq, confidence, baskets`` with both sides sorted.
    """
    g = list(group_cols)
    n_items = F.size("items")
    too_wide = F.raise_error(F.lit(f"an itemset is wider than {max_itemset} items; raise min_support or pass max_len"))
    last_mask = F.when(n_items > max_itemset, too_wide.cast("long")).otherwise(
        F.pow(F.lit(2), n_items).cast("long") - 2
    )
    splits = (
        itemsets.where(n_items >= 2)
        .select(*g, "items", "freq", "baskets",
                F.explode(F.sequence(F.lit(1).cast("long"), last_mask)).alias("mask"))
        .select(
            *g,
            "freq",
            "baskets",
            F.filter("items", lambda x, i: F.col("mask").bitwiseAND(F.pow(F.lit(2), i).cast("long")) != 0).alias(
                "antecedent"
            ),
            "items",
        )
        .select(*g, "freq", "baskets", "antecedent", F.array_except("items", "antecedent").alias("consequent"))
    )
    lookup = itemsets.select(*g, "items", "freq")
    ante = lookup.withColumnRenamed("items", "antecedent").withColumnRenamed("freq", "antecedent_freq")
    cons = lookup.withColumnRenamed("items", "consequent").withColumnRenamed("freq", "consequent_freq")
    if g:
        rules = _join_on_groups(splits, ante, g + ["antecedent"])
        rules = _join_on_groups(rules, cons, g + ["consequent"])
    else:
        rules = splits.join(ante, "antecedent").join(cons, "consequent")
    kept = rules.where(meets(F.col("freq"), F.col("antecedent_freq"), min_confidence))
    return kept.select(
        *g,
        "antecedent",
        "consequent",
        "freq",
        "antecedent_freq",
        "consequent_freq",
        (F.col("freq") / F.col("antecedent_freq")).alias("confidence"),
        "baskets",
    )


def rule_metrics(rules: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The eight rule measures from rule frequencies and the group's basket count ``N`` (``baskets``).

    Evaluated in double precision in this order: supports ``sA, sC, s``; confidence ``s / sA``;
    lift ``confidence / sC``; leverage ``s - sA * sC``; conviction ``(1 - sC) / (1 - confidence)``
    (+Infinity at confidence 1); Zhang's metric ``leverage / max(s (1 - sA), sA (sC - s))`` (0 when
    that maximum is 0). Values are never clamped.
    """
    g = list(group_cols)
    df = rules
    n = F.col("baskets").cast("double")
    s_a = F.col("antecedent_freq") / n
    s_c = F.col("consequent_freq") / n
    s = F.col("freq") / n
    df = df.select(*g, "antecedent", "consequent", s_a.alias("antecedent_support"),
                   s_c.alias("consequent_support"), s.alias("support"))
    s_a, s_c, s = F.col("antecedent_support"), F.col("consequent_support"), F.col("support")
    df = df.withColumn("confidence", s / s_a)
    df = df.withColumn("lift", F.col("confidence") / s_c)
    df = df.withColumn("leverage", s - s_a * s_c)
    df = df.withColumn(
        "conviction",
        F.when(F.col("confidence") == F.lit(1.0), F.lit(float("inf"))).otherwise(
            (F.lit(1.0) - s_c) / (F.lit(1.0) - F.col("confidence"))
        ),
    )
    denominator = F.greatest(s * (F.lit(1.0) - s_a), s_a * (s_c - s))
    df = df.withColumn(
        "zhangs_metric", F.when(denominator == F.lit(0.0), F.lit(0.0)).otherwise(F.col("leverage") / denominator)
    )
    return df.select(*g, "antecedent", "consequent", *RULE_MEASURES)


def format_rules(measured: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The Gold rendering: both sides as ``', '``-joined strings and the eight measures.

    The column set and types are fixed, so an empty rule set gives an empty table of this schema.
    """
    sides = [
        F.array_join(F.array_sort("antecedent"), ", ").alias("antecedents"),
        F.array_join(F.array_sort("consequent"), ", ").alias("consequents"),
    ]
    return measured.select(*group_cols, *sides, *[F.col(c).cast("double").alias(c) for c in RULE_MEASURES])


def rule_summary(gold: DataFrame) -> DataFrame:
    """Rule count and the largest lift rounded to 4 places (halves away from zero); 0 and 0.0 if none."""
    return gold.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rules_discovered"),
        F.coalesce(F.round(F.max("lift"), 4), F.lit(0.0)).cast("double").alias("max_lift_metric"),
    )


def mine_rules(
    baskets_df: DataFrame,
    min_support: float | str | Fraction = DEFAULT_MIN_SUPPORT,
    min_confidence: float | str | Fraction = DEFAULT_MIN_CONFIDENCE,
    group_cols: Sequence[str] = (),
    max_len: int | None = None,
) -> DataFrame:
    """Baskets to the Gold rule table: itemsets, rules, measures, formatting (per group if given)."""
    itemsets = frequent_itemsets(baskets_df, min_support, max_len=max_len, group_cols=group_cols)
    rules = association_rules(itemsets, min_confidence, group_cols=group_cols)
    measured = rule_metrics(rules, group_cols=group_cols)
    return format_rules(measured, group_cols=group_cols).select(*group_cols, *GOLD_COLUMNS)


def _mining_sql(baskets_cte: str, min_support: str = DEFAULT_MIN_SUPPORT, levels: int = 8) -> str:
    """Independent SQL (DuckDB) for frequent itemsets: a level-wise count unrolled ``levels`` deep.

    It shares no code with the Spark miner: each level joins the previous level's sets with every
    basket containing them and extends them by the basket's larger items.
    """
    p, q = ratio(min_support)
    parts = [
        baskets_cte,
        "n AS (SELECT count(*) AS n FROM baskets)",
        "b AS (SELECT items FROM baskets WHERE len(items) > 0)",
        f"""f1 AS (SELECT [x] AS s, count(*) AS c FROM b, unnest(b.items) AS t(x)
               GROUP BY x HAVING count(*) * {q} >= (SELECT n FROM n) * {p})""",
    ]
    for k in range(2, levels + 1):
        parts.append(
            f"""f{k} AS (SELECT s, count(*) AS c FROM (
                  SELECT list_append(f.s, x) AS s FROM f{k - 1} f JOIN b ON list_has_all(b.items, f.s),
                         unnest(b.items) AS t(x) WHERE x > f.s[len(f.s)])
                GROUP BY s HAVING count(*) * {q} >= (SELECT n FROM n) * {p})"""
        )
    union = " UNION ALL ".join(f"SELECT s, c FROM f{k}" for k in range(1, levels + 1))
    parts.append(f"itemsets AS ({union})")
    return "WITH " + ",\n".join(parts)


def _rules_sql(min_confidence: str = DEFAULT_MIN_CONFIDENCE) -> str:
    p, q = ratio(min_confidence)
    return f"""
rules AS (
  SELECT a.s AS antecedent, list_filter(f.s, lambda x: NOT list_contains(a.s, x)) AS consequent,
         f.c AS freq, a.c AS antecedent_freq
  FROM itemsets f JOIN itemsets a ON len(a.s) < len(f.s) AND list_has_all(f.s, a.s)
  WHERE f.c * {q} >= a.c * {p}
),
measured AS (
  SELECT r.antecedent, r.consequent, r.freq, r.antecedent_freq, c.c AS consequent_freq,
         r.antecedent_freq / (SELECT n FROM n) AS sa, c.c / (SELECT n FROM n) AS sc, r.freq / (SELECT n FROM n) AS s
  FROM rules r JOIN itemsets c ON c.s = r.consequent
),
metrics AS (
  SELECT *, s / sa AS confidence FROM measured
),
metrics2 AS (
  SELECT *, confidence / sc AS lift, s - sa * sc AS leverage,
         CASE WHEN confidence = 1.0 THEN 'Infinity'::DOUBLE ELSE (1.0 - sc) / (1.0 - confidence) END AS conviction,
         greatest(s * (1.0 - sa), sa * (sc - s)) AS zden
  FROM metrics
),
gold AS (
  SELECT array_to_string(antecedent, ', ') AS antecedents, array_to_string(consequent, ', ') AS consequents,
         sa AS antecedent_support, sc AS consequent_support, s AS support, confidence, lift, leverage, conviction,
         CASE WHEN zden = 0 THEN 0.0 ELSE leverage / zden END AS zhangs_metric,
         antecedent, consequent, freq, antecedent_freq, consequent_freq
  FROM metrics2
)
"""


def _whole_baskets_cte() -> str:
    from basketry.operators.clean import BRONZE_CLEAN_SQL

    return f"""bronze AS ({BRONZE_CLEAN_SQL}),
baskets AS (
  SELECT "Order_ID",
         COALESCE(list_sort(list_distinct(list("Sub_Category")
           FILTER (WHERE "Sub_Category" IS NOT NULL AND "Sub_Category" <> ''))), []) AS items
  FROM bronze GROUP BY "Order_ID"
)"""


def _split_baskets_cte() -> str:
    from basketry.operators.clean import BRONZE_CLEAN_SQL

    return f"""bronze AS ({BRONZE_CLEAN_SQL}),
words AS (
  SELECT "Order_ID", unnest(CASE WHEN "Sub_Category" IS NULL THEN [NULL] ELSE string_split("Sub_Category", ' ') END) AS w
  FROM bronze
),
baskets AS (
  SELECT "Order_ID", COALESCE(list_sort(list_distinct(list(w) FILTER (WHERE w IS NOT NULL AND w <> ''))), []) AS items
  FROM words GROUP BY "Order_ID"
)"""


_GOLD_SELECT = """SELECT antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift,
       leverage, conviction, zhangs_metric FROM gold"""

# Independent SQL (DuckDB) for frequent sub-category itemsets at support 0.005.
FREQUENT_ITEMSETS_SQL = (
    _mining_sql(_whole_baskets_cte())
    + "\nSELECT s AS items, CAST(c AS BIGINT) AS freq, c / (SELECT n FROM n) AS support FROM itemsets"
)

# Independent SQL (DuckDB) for frequent itemsets of at most three items.
FREQUENT_ITEMSETS_MAX_LEN_SQL = (
    _mining_sql(_whole_baskets_cte())
    + "\nSELECT s AS items, CAST(c AS BIGINT) AS freq, c / (SELECT n FROM n) AS support FROM itemsets WHERE len(s) <= 3"
)

# Independent SQL (DuckDB) for the association rules with their frequencies.
ASSOCIATION_RULES_SQL = (
    _mining_sql(_whole_baskets_cte()) + "," + _rules_sql()
    + """SELECT antecedent, consequent, CAST(freq AS BIGINT) AS freq, CAST(antecedent_freq AS BIGINT) AS antecedent_freq,
       CAST(consequent_freq AS BIGINT) AS consequent_freq, confidence FROM gold"""
)

# Independent SQL (DuckDB) for the eight rule measures.
RULE_METRICS_SQL = (
    _mining_sql(_whole_baskets_cte()) + "," + _rules_sql()
    + """SELECT antecedent, consequent, antecedent_support, consequent_support, support, confidence, lift, leverage,
       conviction, zhangs_metric FROM gold"""
)

# Independent SQL (DuckDB) for the Gold table over whole sub-category values.
GOLD_RULES_SQL = _mining_sql(_whole_baskets_cte()) + "," + _rules_sql() + _GOLD_SELECT

# Independent SQL (DuckDB) for the Gold table over sub-category words.
GOLD_RULES_SPLIT_SQL = _mining_sql(_split_baskets_cte()) + "," + _rules_sql() + _GOLD_SELECT

# Independent SQL (DuckDB) for the rule run summary.
RULE_SUMMARY_SQL = (
    _mining_sql(_whole_baskets_cte()) + "," + _rules_sql()
    + """SELECT CAST(count(*) AS BIGINT) AS total_rules_discovered,
       COALESCE(round(max(lift), 4), 0.0) AS max_lift_metric FROM gold"""
)

# Independent SQL (DuckDB) for the 20 strongest rules by lift.
TOP_RULES_BY_LIFT_SQL = (
    _mining_sql(_whole_baskets_cte()) + "," + _rules_sql()
    + """SELECT CAST(row_number() OVER (ORDER BY lift DESC, support DESC, antecedents, consequents) AS INTEGER) AS rank,
       antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift, leverage,
       conviction, zhangs_metric FROM gold ORDER BY rank LIMIT 20"""
)

# Independent SQL (DuckDB) for rules indexed by antecedent item.
RULES_FOR_ANTECEDENT_ITEM_SQL = (
    _mining_sql(_whole_baskets_cte()) + "," + _rules_sql()
    + """SELECT unnest(antecedent) AS item, antecedents, consequents, confidence, lift FROM gold"""
)
