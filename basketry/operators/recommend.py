"""Rule-based recommendations: for each basket, the items its applicable rules predict.

A rule applies to a basket when its whole antecedent is in the basket. Instead of testing every
rule against every basket (a cross product), the plan works on the distinct item sets that occur
(far fewer than baskets), finds the antecedents each set contains level by level through the
prefix-closed set of antecedents (equi-joins only), and joins the recommendations back to the
baskets on their item set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import mining
from basketry.operators.mining import materialize as _materialize


def contained_antecedents(item_sets: DataFrame, antecedents: DataFrame, max_len: int) -> DataFrame:
    """Pairs ``(items, antecedent)`` where the sorted ``antecedent`` is a subset of ``items``.

    ``antecedents`` has one sorted array column ``antecedent``. Candidates grow by one item per
    level and survive only while they are a prefix of some antecedent.
    """
    prefixes = (
        antecedents.select(
            "antecedent",
            F.explode(F.sequence(F.lit(1), F.size("antecedent"))).alias("k"),
        )
        .select(F.slice("antecedent", 1, F.col("k")).alias("prefix"))
        .distinct()
    )
    level = item_sets.select("items", F.explode("items").alias("x")).select("items", F.array("x").alias("prefix"))
    level = level.join(prefixes, "prefix", "left_semi")
    found = [level]
    for _ in range(1, max_len):
        level = level.select(
            "items", "prefix",
            F.explode(F.filter("items", lambda y: y > F.element_at(F.col("prefix"), -1))).alias("y"),
        ).select("items", F.concat("prefix", F.array("y")).alias("prefix"))
        level = level.join(prefixes, "prefix", "left_semi")
        found.append(level)
    out = found[0]
    for extra in found[1:]:
        out = out.unionByName(extra)
    return out.join(antecedents.select(F.col("antecedent").alias("prefix")).distinct(), "prefix", "left_semi").select(
        "items", F.col("prefix").alias("antecedent")
    )


def predictions(item_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per item set, applicable rule and item of its consequent that the set lacks.

    Columns: ``items, item`` and the rule's columns. Item sets with nothing to predict give no row.
    """
    antecedents = rules.select("antecedent").distinct()
    longest = antecedents.agg(F.max(F.size("antecedent"))).first()[0] or 1
    pairs = contained_antecedents(item_sets, antecedents, longest)
    predicted = pairs.join(rules, "antecedent").select("items", *rules.columns, F.explode("consequent").alias("item"))
    return predicted.where(~F.array_contains("items", F.col("item")))


def recommend(baskets_df: DataFrame, rules: DataFrame, key: str = "Order_ID") -> DataFrame:
    """One row per basket: its key, items, and the sorted distinct predicted items it lacks."""
    item_sets = _materialize(baskets_df.select("items").distinct())
    recs = predictions(item_sets, rules).groupBy("items").agg(F.array_sort(F.collect_set("item")).alias("recommended"))
    joined = baskets_df.select(key, "items").join(recs, "items", "left")
    return joined.select(
        key, "items", F.coalesce("recommended", F.array().cast("array<string>")).alias("recommended")
    )


def ranked_recommendations(baskets_df: DataFrame, rules: DataFrame, key: str = "Order_ID") -> DataFrame:
    """One row per basket and predicted item it lacks, ranked by the best rule that predicts the item.

    The best rule has the highest confidence, then the highest lift; items rank the same way, then by
    code point. Confidences are compared as decimals of 25 places, which tell any two ratios of up to
    10^12 baskets apart. At equal confidence the rarer consequent has the higher lift, so lifts are
    compared by whole counts. Items are ranked once for each distinct item set, not for each basket.
    """
    item_sets = _materialize(baskets_df.select("items").distinct())
    exact = F.col("freq").cast("decimal(13,0)") / F.col("antecedent_freq").cast("decimal(24,0)")
    lift = F.col("confidence") / (F.col("consequent_freq") / F.col("baskets"))
    order = F.struct((-exact).alias("c"), F.col("consequent_freq").alias("f"))
    best = predictions(item_sets, rules).groupBy("items", "item").agg(
        F.min(F.struct(order.alias("order"), "confidence", lift.alias("lift"))).alias("rule")
    )
    entry = F.struct("rule.order", "item", "rule.confidence", "rule.lift")
    ranked = best.groupBy("items").agg(F.array_sort(F.collect_list(entry)).alias("ranked"))
    rows = baskets_df.select(key, "items").join(ranked, "items").select(key, F.posexplode("ranked").alias("i", "r"))
    return rows.select(key, (F.col("i") + 1).alias("rank"), "r.item", "r.confidence", "r.lift")


def rules_on_other_baskets(measured: DataFrame, baskets_df: DataFrame) -> DataFrame:
    """How rules mined elsewhere hold on these baskets: one row per rule.

    ``measured`` holds ``antecedent, consequent, confidence, lift``. Added are ``later_baskets`` (baskets
    with the whole antecedent), ``later_confidence`` (null if there are none) and ``later_lift`` (null
    if the confidence is, or if no basket has the whole consequent).
    """
    rules = _materialize(measured.select("antecedent", "consequent", "confidence", "lift").withColumn(
        "both", F.array_sort(F.concat("antecedent", "consequent"))))
    weighted = _materialize(baskets_df.groupBy("items").agg(F.count(F.lit(1)).alias("n")))
    asked = rules.select(F.explode(F.array("antecedent", "consequent", "both")).alias("antecedent")).distinct()
    longest = asked.agg(F.max(F.size("antecedent"))).first()[0] or 1
    held = contained_antecedents(weighted, asked, longest).join(weighted, "items")
    held = _materialize(held.groupBy("antecedent").agg(F.sum("n").alias("n")))
    for side in ("antecedent", "consequent", "both"):
        rules = rules.join(held.toDF(side, f"n_{side}"), side, "left")
    total = weighted.select(F.sum("n")).scalar()
    found = F.coalesce("n_antecedent", F.lit(0)).cast("bigint")
    confidence = F.when(found > 0, F.coalesce("n_both", F.lit(0)) / found)
    return rules.select(
        "antecedent", "consequent", "confidence", "lift", found.alias("later_baskets"),
        confidence.alias("later_confidence"), (confidence / (F.col("n_consequent") / total)).alias("later_lift"),
    )


def _rules_cte() -> str:
    return mining._mining_sql(mining._whole_baskets_cte()) + "," + mining._rules_sql()


# Independent SQL (DuckDB): every rule tried on every basket, items ranked by their best rule.
RANKED_RECOMMENDATIONS_SQL = f"""
{_rules_cte()},
predicted AS (
  SELECT b."Order_ID", unnest(g.consequent) AS item, b.items, g.confidence, g.lift, g.freq / g.antecedent_freq AS c,
         g.consequent_freq AS f
  FROM baskets b JOIN gold g ON list_has_all(b.items, g.antecedent)
),
best AS (
  SELECT "Order_ID", item, arg_min(confidence, (-c, f)) AS confidence, arg_min(lift, (-c, f)) AS lift, min((-c, f)) AS o
  FROM predicted WHERE NOT list_contains(items, item) GROUP BY ALL
)
SELECT "Order_ID", CAST(row_number() OVER (PARTITION BY "Order_ID" ORDER BY o, item) AS INTEGER) AS rank, item,
       confidence, lift
FROM best
"""
