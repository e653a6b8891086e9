"""SimHash near-duplicates: 64-bit fingerprints and all links of a small Hamming distance.

Links are found by the generalised pigeonhole principle. Correlated bits share a part of the
fingerprint, and each part has its own threshold: two fingerprints within the distance must agree up
to the threshold in at least one part. The thresholds come from counted part values, so that few
candidates have to be verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketry.llm.batches import text_blocks, texts_of, with_columns
from basketry.llm.components import components
from basketry.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BITS = 64
PARTS = 4
HASH_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    ones, total = np.zeros(BITS, np.int64), len(words) - size + 1
    for start in range(0, total, _BLOCK):
        shingles = zip(*(words[start + i : min(start + _BLOCK, total) + i] for i in range(size)), strict=True)
        hashes = np.fromiter((xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, size: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a long) of every text, whole; a null text is empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            found = [fingerprint(text, size) for text in texts_of(block, text_col)]
            yield with_columns(block, [id_col], fingerprint=np.array(found, np.int64))

    source = docs.select(id_col, text_col)
    return source.mapInArrow(hashed, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, fingerprint bigint")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def bit_groups(nodes: DataFrame, parts: int = PARTS) -> list[list[int]]:
    """The bits in equal groups, correlated ones together, from counts over all fingerprints."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        i, j = np.indices(both.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.ravel()), pa.array(j.ravel()), pa.array(both.ravel().astype(np.int64))], ["i", "j", "n"]
        )

    both = np.zeros((BITS, BITS))
    total = nodes.count()
    counted = nodes.select("fingerprint").mapInArrow(count, "i bigint, j bigint, n bigint")
    for i, j, n in counted.groupBy("i", "j").agg(F.sum("n")).collect():
        both[i, j] = n
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    related = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    while free:
        left = sorted(free)
        group = [max(left, key=lambda bit: related[bit, left].sum())]
        while len(group) < BITS // parts:
            group.append(max((b for b in left if b not in group), key=lambda bit: related[bit, group].sum()))
        free -= set(group)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], distance: int) -> list[int]:
    """A threshold for each part, of the least summed cost, that together miss no pair within ``distance``.

    ``costs[part][t + 1]`` is the estimated number of candidates at threshold t; -1 skips the part.
    The thresholds must add up to ``distance - parts + 1``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for threshold, extra in enumerate(part, -1):
                found = (cost + extra, [*chosen, threshold])
                if total + threshold not in step or found < step[total + threshold]:
                    step[total + threshold] = found
        best = step
    return best[distance - len(costs) + 1][1]


def _keys(masks: list[int], flips: list[list[int]]) -> Column:
    """All (part, value) keys of a fingerprint: its bits in each part, each with every given set flipped."""
    return F.explode(F.array(*(
        F.struct(F.lit(part).alias("part"), F.col("fingerprint").bitwiseXOR(F.lit(_signed(flip)))
                 .bitwiseAND(F.lit(_signed(masks[part]))).alias("value"))
        for part in range(len(masks)) for flip in flips[part]
    )))


def links(nodes: DataFrame, distance: int = MAX_DISTANCE, parts: int = PARTS) -> DataFrame:
    """Edges ``a``-``b`` between ``node`` ids that connect all fingerprints within ``distance`` bits.

    ``nodes`` holds distinct ``fingerprint`` values with a ``node`` id each. A fingerprint with up to
    65 candidates is compared with each. One with more sends its key to every value one flip away:
    those who meet there are within two bits, and any two within two bits meet, so crowded groups
    need no pairs. This second way holds for a distance of 2; at others every candidate is verified.
    """
    groups = bit_groups(nodes, parts)
    masks = [sum(1 << bit for bit in group) for group in groups]
    index = nodes.select("node", "fingerprint", _keys(masks, [[0]] * parts).alias("key")).select("*", "key.*").drop("key")
    values = stored(index.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")), "simhash")
    pairs = {part: float(n) for part, n in values.groupBy("part").agg(F.sum(F.col("n").cast("double") ** 2)).collect()}
    sets = [[[sum(1 << b for b in c) for k in range(t + 1) for c in combinations(group, k)] for t in range(-1, distance + 1)]
            for group in groups]
    thresholds = allocate([[len(s) * pairs.get(part, 0.0) for s in sets[part]] for part in range(parts)], distance)
    flips = [sets[part][t + 1] for part, t in enumerate(thresholds)]

    asked = nodes.select("node", "fingerprint", _keys(masks, flips).alias("key")).select("*", "key.*").drop("key")
    limit = BITS + 1 if distance == 2 else None
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance
    if limit is None:
        others = index.select("part", "value", F.col("node").alias("b"), F.col("fingerprint").alias("other"))
        return asked.join(others, ["part", "value"]).where(near & (F.col("node") != F.col("b"))).selectExpr("node a", "b")

    counted = asked.join(values, ["part", "value"]).groupBy("node", "fingerprint").agg(F.sum("n").alias("met"))
    counted = stored(counted, "simhash")
    few = counted.where(F.col("met") <= limit)
    few = few.select("node", "fingerprint", _keys(masks, flips).alias("key")).select("*", "key.*").drop("key")
    others = index.join(values.where(F.col("n") <= limit).select("part", "value"), ["part", "value"])
    others = others.select("part", "value", F.col("node").alias("b"), F.col("fingerprint").alias("other"))
    compared = few.join(others, ["part", "value"]).where(near & (F.col("node") != F.col("b"))).selectExpr("node a", "b")

    around = F.explode(F.array(*(F.lit(_signed(flip)) for flip in [0, *(1 << bit for bit in range(BITS))])))
    meeting = counted.where(F.col("met") > limit).select("node", "fingerprint", around.alias("flip"))
    meeting = meeting.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place"))
    # At most 65 distinct fingerprints can meet at one place.
    met = meeting.agg(F.collect_list("node").alias("met")).where(F.size("met") > 1)
    met = met.select(F.explode("met").alias("a"), F.array_min("met").alias("b")).where("a <> b")
    return compared.union(met).distinct()


def near_duplicates(
    docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id``, the least id reachable over near fingerprints.

    Texts without words have fingerprint 0 and link like any other. Repeated rows come back each.
    Rows with a null id link nothing and have a null component; an empty table gives no rows.
    """
    marked = stored(fingerprints(docs, size, id_col, text_col), "simhash")
    known = marked.where(F.col(id_col).isNotNull())
    nodes = stored(known.groupBy("fingerprint").agg(F.min(id_col).alias("node")), "simhash")
    found = components(links(nodes, distance))
    labels = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    with_id = known.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")
    return reduce(DataFrame.union, [
        with_id, marked.where(F.col(id_col).isNull()).select(id_col, "fingerprint", F.lit(None).alias("component_id")),
    ])


def keep_first(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row for each group of near-duplicates, the one of the least id; null ids stay."""
    found = near_duplicates(docs, size, distance, id_col)
    first = found.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col)).distinct()
    once = docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
    return once.select(docs.columns).union(docs.where(F.col(id_col).isNull()))
