"""Brand, product type and attributes of product names, by a model learned from annotated names.

A name is cut into words, and a logistic regression gives every word a tag from the word itself, its
shape and its neighbours. A tag says what a word belongs to and whether it begins there, so
neighbouring attributes stay apart. Words of one span are then put together again.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.mining import materialize

LABELS = ["BRAND", "TYPE", "ATTRIBUTE"]

# A word: letters, marks and digits, joined by inner signs, with an inch sign after a digit.
WORD = r"""[\p{L}\p{M}\p{N}]+(?:[-.'’][\p{L}\p{M}\p{N}]+|(?<=\p{N}),\p{N}+)*(?:(?<=\p{N})")?"""

FEATURES = 1 << 15


def words(names: DataFrame) -> DataFrame:
    """Every word of each distinct, non-null ``name``: ``name, start, end, clues``; offsets in code points."""
    by_name = Window.partitionBy("name").orderBy("i")
    pieces = names.where(F.col("name").isNotNull()).distinct().select(
        "name", F.posexplode(F.regexp_extract_all("name", F.lit(f"(?s){WORD}|."), 0)).alias("i", "word"))
    placed = pieces.withColumn("end", F.sum(F.length("word")).over(by_name)).where(F.col("word").rlike(r"[\p{L}\p{N}]"))

    def near(offset: int) -> Column:
        return F.coalesce(F.lower(F.lag("word", offset).over(by_name)), F.lit("-"))

    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("word", r"\p{N}+", "0"), r"\p{Lu}+", "A"), r"[\p{Ll}\p{Lo}\p{M}]+", "a")
    # No clue tells a word's place in the name: most names begin with the brand, and the model would
    # learn that rather than the words.
    parts = {"word": near(0), "before": near(1), "after": near(-1), "shape": shape}
    clues = F.array(*(F.concat(F.lit(f"{kind}="), value) for kind, value in parts.items()))
    return placed.select("name", (F.col("end") - F.length("word")).alias("start"), "end", clues.alias("clues"))


def learn_tags(found: DataFrame, annotations: DataFrame) -> LogisticRegressionModel:
    """Learn the tags of words from ``annotations`` (``product_name``, ``entities``).

    Null entities mean a name that is not annotated. Spans with a null field, another label or
    positions outside the name are ignored. Raises ``ValueError`` if no annotated name has a word.
    """
    usable = F.filter("entities", lambda e: e["label"].isin(LABELS) & (e["start"] >= 0) & (e["start"] < e["end"])
                      & (e["end"] <= F.length("product_name")))
    known = annotations.where(F.col("entities").isNotNull()).select(F.col("product_name").alias("name"), usable.alias("spans"))
    span = F.get(F.filter("spans", lambda e: (e["start"] < F.col("end")) & (e["end"] > F.col("start"))), F.lit(0))
    kind = F.array_position(F.array(*map(F.lit, LABELS)), span["label"])
    tag = F.when(span.isNull(), 0).otherwise(2 * kind - (span["start"] >= F.col("start")).cast("int"))
    rows = materialize(_hashed(found.join(known, "name").withColumn("tag", tag.cast("double"))).select("features", "tag"))
    if rows.isEmpty():
        raise ValueError("no annotated product name to learn from")
    return LogisticRegression(labelCol="tag", family="multinomial", regParam=1e-4, maxIter=60, standardization=False).fit(rows)


def _hashed(found: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="clues", outputCol="features").transform(found)


def extract_entities(names: DataFrame, annotations: DataFrame) -> DataFrame:
    """One row per distinct non-null name: ``Product_Name, brand, product_type, attributes``.

    ``names`` has one column. Brand and type are the first spans of their kind, null if there is none;
    attributes are all, left to right. Each is a piece of the name as written. A name without letters
    or digits has none of them.
    """
    names = materialize(names.toDF("name").where("name IS NOT NULL").distinct())
    found = materialize(words(names))
    model = learn_tags(found, annotations)
    tagged = model.transform(_hashed(found)).select("name", "start", "end", F.col("prediction").cast("int").alias("tag"))

    by_name = Window.partitionBy("name").orderBy("start")
    kind = F.ceil(F.col("tag") / 2).cast("int")
    begins = (F.col("tag") % 2 == 1) | (kind != F.lag(kind, 1, 0).over(by_name))
    spans = tagged.withColumn("kind", kind).withColumn("span", F.sum(begins.cast("int")).over(by_name)).where("kind > 0")
    spans = spans.groupBy("name", "span", "kind").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    text = F.col("name").substr(F.col("start") + 1, F.col("end") - F.col("start"))
    texts = spans.select("name", "kind", "start", text.alias("text")).groupBy("name").agg(
        F.min_by("text", F.when(F.col("kind") == 1, F.col("start"))).alias("brand"),
        F.min_by("text", F.when(F.col("kind") == 2, F.col("start"))).alias("product_type"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == 3, F.struct("start", "text")))).alias("attributes"),
    )
    return names.join(texts, "name", "left").select(
        F.col("name").alias("Product_Name"), "brand", "product_type",
        F.coalesce(F.col("attributes.text"), F.array().cast("array<string>")).alias("attributes"),
    )
