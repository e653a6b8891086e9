"""Document fingerprints by consistent weighted sampling.

A text is a bag of word pairs, weighted by how often they occur. In each of ``DRAWS`` draws every distinct
pair gets a rank from gamma variates that depend on the pair and the draw, and on its weight; the pair of
least rank is the draw's sample. Two texts agree in a draw with a probability equal to the generalised
Jaccard similarity (sum of least weights over sum of greatest) of their pairs.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DRAWS = 128
DRAWS_AT_ONCE = 32
PAIRS_AT_ONCE = 16


def next_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text and the text of the next lower id (``after``; behind the lowest comes the highest).

    Columns: ``part``, ``guest``, ``id``, ``text``, ``after``, and ``place``, the row's number in its part. Ids are dealt into ranges. The first row
    of each range also visits the range that it follows, as a guest, so no row needs another task's.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile(id_col, [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    known = F.array(*(F.lit(int(b)) for b in bounds)) if bounds else F.array(F.lit(0)).cast("array<bigint>")
    part = F.size(F.filter(known, lambda b: b < F.col(id_col)))
    heads = sorted((r.part, r.head) for r in docs.groupBy(part.alias("part")).agg(F.max(id_col).alias("head")).collect())
    # The range above a head's own; the highest head follows the lowest range.
    follows = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    table = spark.createDataFrame(follows, "head bigint, visits int")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), part.alias("own"))
    rows = rows.join(F.broadcast(table), F.col("id") == F.col("head"), "left")
    stays = F.array_compact(F.array(F.struct(F.col("own").alias("part"), F.lit(False).alias("guest")),
                                    F.when(F.col("visits").isNotNull(), F.struct(F.col("visits").alias("part"), F.lit(True).alias("guest")))))
    rows = rows.select("id", "text", F.explode(stays).alias("at")).select("at.*", "id", "text").repartition(ranges, "part")
    down = Window.partitionBy("part").orderBy("guest", F.desc("id"))
    return rows.select("*", F.lead("text").over(down).alias("after"), F.row_number().over(down).alias("place"))


def edited(text: Column, after: Column) -> Column:
    """``text`` with its last half replaced by as many characters from the start of ``after``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(after, F.lit(1), half))


def weighted_pairs(texts: DataFrame, text_col: str) -> DataFrame:
    """``texts`` with ``pairs`` and ``often`` instead of ``text_col``.

    ``pairs`` holds a hash of each distinct pair of neighbouring words, case aside; the last word pairs with
    nothing. ``often`` has the ``pair`` and ``weight`` of those that occur more than once.
    """
    others = [name for name in texts.columns if name != text_col]
    words = F.filter(F.split(F.lower(text_col), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    found = texts.select(*others, words.alias("words"))
    hashes = F.zip_with("words", F.expr("slice(words, 2, size(words))"), lambda word, after: F.xxhash64(word, F.coalesce(after, F.lit(""))))
    found = found.select(*others, F.sort_array(hashes).alias("sorted"))
    # Each repeated pair stands here once less than it occurs.
    again = F.expr("filter(sorted, (pair, i) -> pair <=> get(sorted, i - 1))")
    found = found.select(*others, F.array_distinct("sorted").alias("pairs"), again.alias("again"))
    ends = F.expr("filter(transform(again, (pair, i) -> i), i -> not get(again, i) <=> get(again, i + 1))")
    found = found.select(*others, "pairs", "again", ends.alias("ends"))
    often = F.expr("transform(ends, (last, i) -> struct(get(again, last) as pair, last - coalesce(get(ends, i - 1), -1) + 1 as weight))")
    return found.select(*others, "pairs", often.alias("often"))


def least_rank(key: int) -> Column:
    """An aggregate: the sample of one draw, as a number whose last 16 bits name pair and step.

    The greater the number, the less the rank. With exponential variates x, y and z, a pair's gamma variates
    are x + y and r = ln(1 + y / x) + z. Its rank is x at weight 1, for which a hash can stand as it is, and
    x * exp(-r * step) at greater weights, with step = floor((ln(weight) + z) / r). Texts in which weights
    differ little mostly share the step, and with it the sample.
    """
    unit = "((shiftright({}, 12) + 2251799813685248.5D) / 4503599627370496D)".format  # a hash as a number between 0 and 1
    first = f"xxhash64(pair ^ draws ^ {key}L)"
    second = f"xxhash64({first})"
    third = f"xxhash64({second})"
    x, y, z = (f"(-ln({unit(bits)}))" for bits in (first, second, third))
    r = f"(ln(1 + {y} / {x}) + {z})"
    step = f"floor((ln(weight) + {z}) / {r})"
    place = f"cast((0.5D + expm1(-{x} * exp(-{step} * {r}))) * 281474976710656D as bigint)"
    single = [f"xxhash64(p{i} ^ draws ^ {key}L)" for i in range(PAIRS_AT_ONCE)]
    # A rank is at least x * exp(-z) / weight. Without a logarithm, this rules out most pairs that others beat anyway.
    rival = unit(f"greatest({', '.join(single[: PAIRS_AT_ONCE // 2])})")
    near = f"(1 - {unit(first)}) * {unit(third)} <= weight * (1 / {rival} - 1)"
    heavier = f"""case when weight > 1 and {near} and {y} <= {x} * (weight - 1)
        then shiftleft({place}, 16) | (({first} + {step} * 40503) & 65535) end"""
    return F.expr(f"max(greatest({', '.join(single)}, {heavier}))")


def signatures(texts: DataFrame, keys: list[str], sides: dict[str, str], draws: int = DRAWS) -> DataFrame:
    """``keys`` and, for each text column in ``sides``, its signature: an array of one sample for each draw.

    A text without words has an empty signature, and null has none.
    """
    source = Random(draws)
    blocks = [source.getrandbits(63) for _ in range(-(-draws // DRAWS_AT_ONCE))]
    own = F.array(*(F.struct(F.lit(side).alias("side"), F.col(column).alias("text")) for side, column in enumerate(sides.values())))
    rows = texts.select(*keys, F.monotonically_increasing_id().alias("row"), own.alias("own"))
    by = [*keys, "row", "side"]
    bags = weighted_pairs(rows.select(*keys, "row", F.explode_outer("own").alias("of")).select(*keys, "row", "of.*"), "text")
    # Each row takes some pairs, the last ones maybe twice, and one that occurs more often.
    count = F.greatest(F.lit(1), F.ceil(F.size("pairs") / PAIRS_AT_ONCE).cast("int"), F.size("often"))
    bags = bags.select(*by, "pairs", "often", F.size("pairs").alias("n"), F.sequence(F.lit(0), count - 1).alias("places"))
    taken = F.expr(f"""transform(places, i -> struct(
        slice(pairs, least(i * {PAIRS_AT_ONCE}, greatest(n - {PAIRS_AT_ONCE}, 0)) + 1, {PAIRS_AT_ONCE}) as some, get(often, i) as heavy))""")
    # Outer, as an inner one would first build all arrays once more to see whether they are empty.
    bags = bags.select(*by, "n", taken.alias("taken")).select(*by, "n", F.explode_outer("taken").alias("taken"))
    bags = bags.select(*by, "n", "taken", F.posexplode_outer(F.array(*map(F.lit, blocks))).alias("block", "draws"))
    pairs = (F.coalesce(F.get("taken.some", F.lit(i)), F.get("taken.some", F.lit(0)), F.lit(0)).alias(f"p{i}") for i in range(PAIRS_AT_ONCE))
    bags = bags.select(*by, "n", "block", "draws", *pairs, F.coalesce("taken.heavy.pair", F.lit(0)).alias("pair"),
                       F.coalesce("taken.heavy.weight", F.lit(1)).alias("weight"))
    best = [f"best{i}" for i in range(DRAWS_AT_ONCE)]
    found = bags.groupBy(*by, "n", "block").agg(*(least_rank(source.getrandbits(63)).alias(name) for name in best))
    samples = F.array(*(F.col(name).bitwiseAND(F.lit(65535)).cast("int") for name in best))
    found = found.select(*by, "n", F.struct("block", samples.alias("samples")).alias("drawn"))
    parts = [F.collect_list(F.when((F.col("side") == side) & F.col("n").isNotNull(), F.struct("n", "drawn"))).alias(name)
             for side, name in enumerate(sides)]
    whole = found.groupBy(*keys, "row").agg(*parts)
    return whole.select(*keys, *(
        F.when(F.size(name) > 0, F.when(F.col(name)[0]["n"] == 0, F.array().cast("array<int>")).otherwise(
            F.slice(F.flatten(F.sort_array(F.col(name)["drawn"])["samples"]), 1, draws))).alias(name) for name in sides))


def written(signature: Column, draws: int = DRAWS) -> Column:
    """A signature as text: four hexadecimal digits for each draw, ``----`` if it is empty."""
    digits = F.array_join(F.transform(signature, lambda sample: F.lower(F.lpad(F.hex(sample), 4, "0"))), "")
    return F.when(F.size(signature) == 0, "----" * draws).otherwise(digits)


def likeness(one: Column, other: Column) -> Column:
    """The share of draws in which both signatures hold the same sample; 1 if both are empty, 0 if one is."""
    same = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda equal: equal))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).otherwise(same / F.greatest(F.size(one), F.size(other)))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", draws: int = DRAWS) -> DataFrame:
    """Fingerprints of all texts and of their edited versions, and how alike they are.

    Returns ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the next lower id's text). Null texts are empty;
    empty texts have an empty signature. Each row comes back once, also if rows repeat an id or are equal.
    """
    changed = F.when(~F.col("guest"), edited(F.col("text"), F.col("after")))
    texts = next_texts(docs, id_col, text_col).select(
        "part", "guest", "place", "id", "text", F.length("text").cast("long").alias("n_chars"), changed.alias("edited"))
    texts = texts.withColumn("edited_sha256", F.sha2("edited", 256))
    both = signatures(texts, ["part", "guest", "place", "id", "n_chars", "edited_sha256"], {"own": "text", "other": "edited"}, draws)
    down = Window.partitionBy("part").orderBy("place")
    both = both.withColumn("next", F.lead("own").over(down)).where(~F.col("guest"))
    return both.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", written(F.col("own"), draws).alias("fingerprint"),
        written(F.col("other"), draws).alias("edited_fingerprint"), likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
