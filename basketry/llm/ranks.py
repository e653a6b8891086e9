"""Gapless numbers for the rows of a key, also when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_ranks(df: DataFrame, key: str, order: Column, ties: list[str], out: str, slices: int = 256) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each ``key``, in the order of the 64-bit hash ``order``.

    Each key's rows are cut into ``slices`` ranges of the hash. Rows are numbered within a range and
    the range's offset is added, so no task sorts more than one range of a key. ``df`` is read twice
    and should be a stored table. ``key`` must not be null; rows equal in ``order`` follow ``ties``.
    """
    bits = slices.bit_length() - 1
    cut = df.withColumn("_order", order).withColumn("_slice", F.shiftright("_order", 64 - bits))
    sizes = cut.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(key).orderBy("_slice")) - F.col("_n")
    offsets = sizes.select(key, "_slice", before.alias("_before"))
    within = Window.partitionBy(key, "_slice").orderBy("_order", *ties)
    return (
        cut.join(offsets, [key, "_slice"])
        .withColumn(out, F.col("_before") + F.row_number().over(within) - 1)
        .drop("_order", "_slice", "_before")
    )
