"""Merging delivered files into Bronze so the latest delivery of every line wins.

A delivery is the set of lines of one ``(source_file, ingested_at)``. ``BronzeMerge.apply`` takes
any batch of delivered lines and:

1. drops deliveries already applied (left anti-join with the applied-deliveries log),
2. unions the remaining lines with the current table and keeps, per ``(Order_ID, Product_Name)``,
   the row with the latest ``ingested_at`` (ties: first by the other 17 columns, ascending, nulls
   last) with one map-side-combined aggregation,
3. fills the defaults, writes the result as a new table version, points the table at it, and only
   then records the applied deliveries.

The choice is associative, so applying deliveries in one batch or several batches cut at any
``ingested_at`` gives the same table, and re-applying a delivery changes nothing. A crash between
steps 3's writes re-applies the same deliveries on restart, which is harmless for the same reason.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.clean import dedupe, drop_noise, fill_defaults
from basketry.schemas import LINE_KEY, RAW_COLUMNS
from basketry.sources.tables import Layers, write_table

DELIVERY = ["source_file", "ingested_at"]


class BronzeMerge:
    """A Bronze table maintained by merging deliveries; ``layers`` says where it is stored."""

    def __init__(self, spark: SparkSession, layers: Layers, table: str = "bronze_merged"):
        self.spark = spark
        self.layers = layers
        self.table = table
        self.log_table = f"{table}_applied"

    def _exists(self, short: str) -> bool:
        return self.spark.catalog.tableExists(self.layers.name(short))

    def current(self) -> DataFrame | None:
        return self.spark.table(self.layers.name(self.table)) if self._exists(self.table) else None

    def applied(self) -> DataFrame | None:
        return self.spark.table(self.layers.name(self.log_table)) if self._exists(self.log_table) else None

    def apply(self, lines: DataFrame) -> DataFrame:
        """Merge a batch of delivered lines; return the table as stored afterwards."""
        incoming = drop_noise(lines).select(*RAW_COLUMNS, *DELIVERY)
        done = self.applied()
        if done is not None:
            incoming = incoming.join(done, DELIVERY, "left_anti")
        incoming = incoming.persist()
        deliveries = incoming.select(*DELIVERY).distinct()
        if deliveries.isEmpty():
            incoming.unpersist()
            current = self.current()
            return current if current is not None else self._write(self._empty())
        candidates = incoming.drop("source_file")
        current = self.current()
        if current is not None:
            candidates = current.unionByName(candidates)
        order = [F.col("ingested_at").desc(), *[c for c in RAW_COLUMNS if c not in LINE_KEY]]
        merged = fill_defaults(dedupe(candidates, LINE_KEY, order_by=order))
        stored = self._write(merged.select(*RAW_COLUMNS, "ingested_at"))
        write_table(deliveries, self.layers.name(self.log_table), path=self.layers.path(self.log_table), mode="append")
        incoming.unpersist()
        return stored

    def _empty(self) -> DataFrame:
        schema = self.spark.createDataFrame([], "ingested_at timestamp").schema
        from basketry.schemas import RAW_SCHEMA

        fields = RAW_SCHEMA.fields + schema.fields
        from pyspark.sql import types as T

        return self.spark.createDataFrame([], T.StructType(fields))

    def _write(self, df: DataFrame) -> DataFrame:
        version = f"{self.layers.path(self.table)}/v-{uuid.uuid4().hex}"
        return write_table(df, self.layers.name(self.table), path=version)
