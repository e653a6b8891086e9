"""Balance shards in bytes, tokens and rows at once, keeping copies of a text together.

Texts are gathered into bundles whose number is bounded whatever the input: large groups of copies on
their own, all others by hash. The bundles are placed by vector bin packing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.mixing import WORD
from basketry.llm.ranks import add_ranks
from basketry.llm.storage import stored

BUNDLES = 4096
MEASURES = ("size", "tokens", "n_rows")


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each bundle; ``loads`` has a row for each, one column for each measure.

    The largest bundle goes first, each to the shard whose residual capacity has the highest dot
    product with it. Then bundles move from the shard with the most bytes to that with the least as
    long as that brings the two closer, so the first measure ends near equal.
    """
    loads = loads / np.maximum(loads.sum(0), 1) * shards
    room, chosen = np.ones((shards, loads.shape[1])), np.zeros(len(loads), int)
    for i in np.argsort(-loads.max(1), kind="stable"):
        chosen[i] = np.argmax(room @ loads[i])
        room[chosen[i]] -= loads[i]
    first = loads[:, 0]
    for _ in range(len(loads)):
        high, low = np.argmin(room[:, 0]), np.argmax(room[:, 0])
        half = (room[low, 0] - room[high, 0]) / 2
        own = np.flatnonzero((chosen == high) & (first > 0) & (first < 2 * half))
        if not len(own):
            break
        moved = own[np.argmin(np.abs(first[own] - half))]
        chosen[moved] = low
        room[high] += loads[moved]
        room[low] -= loads[moved]
    return chosen


def assign_shards(docs: DataFrame, shards: int = 8, bundles: int = BUNDLES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    Size is the text's UTF-8 bytes plus one, tokens are its words. Sizes of shards come out near
    equal, tokens and rows close to it. Rows of one text share a shard, unless they make up more
    than half of one: such a group is dealt out by id. A null text is empty. ``slot`` counts 0, 1,
    2, ... within a shard. The bundles, at most a few thousand, are placed on the driver.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        id_col, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"), F.xxhash64(text).alias("copies"),
    ), "sharding")
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n_rows")]
    total = rows.agg(*sums).first()
    # A group's largest share of a measure, in shards.
    share = F.greatest(*(F.col(m) * (shards / max(total[m] or 0, 1)) for m in MEASURES))
    large = (rows.groupBy("copies").agg(*sums).withColumn("share", share).where(F.col("share") > shards * 4 / bundles)
             .select("copies", F.when(F.col("share") > 0.5, F.ceil(F.col("share") * bundles / shards / 4)).otherwise(1).alias("cuts")))
    # At most three quarters of ``bundles`` groups can have such a share, so they fit a broadcast.
    deal = F.when(F.col("cuts").isNull(), F.pmod("copies", F.lit(bundles))).otherwise(F.xxhash64("copies", F.pmod(F.xxhash64(id_col), "cuts")))
    bundled = rows.join(F.broadcast(large), "copies", "left").withColumn("bundle", deal)
    loads = bundled.groupBy("bundle").agg(*sums).orderBy("bundle").toPandas()
    loads["shard"] = place(loads[list(MEASURES)].to_numpy(float), shards) if len(loads) else 0
    table = docs.sparkSession.createDataFrame(
        list(zip(loads.bundle.tolist(), loads.shard.tolist(), strict=True)), "bundle bigint, shard int")
    placed = bundled.join(F.broadcast(table), "bundle").select(id_col, "size", "text_crc32", "shard")
    return add_ranks(placed, "shard", F.xxhash64(id_col), [id_col, "text_crc32"], "slot", slices=1024)
