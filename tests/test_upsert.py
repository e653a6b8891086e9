"""Merging deliveries into Bronze: latest delivery wins, batch cuts and re-runs change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketry.plans.upsert import BronzeMerge
from basketry.schemas import RAW_COLUMNS
from basketry.sources.tables import Layers

T0 = dt.datetime(2024, 1, 1)


def deliveries(spark):
    # Deliveries made up for the test: a correction changes payment and quantity of a line.
    def row(order, name, pay, qty, src, hours):
        values = {c: None for c in RAW_COLUMNS}
        values.update(Order_ID=order, Product_Name=name, Payment_Mode=pay, Quantity=qty)
        return (*[values[c] for c in RAW_COLUMNS], src, T0 + dt.timedelta(hours=hours))

    rows = [
        row("1", "Pen", "UPI", 1, "f1.csv", 1),
        row("1", "Pen", "UPI", 1, "f1.csv", 1),
        row("2", "Cup", None, 2, "f1.csv", 1),
        row("1", "Pen", "Card", 3, "corr.csv", 5),
        row(None, None, "Cash", 4, "f2.csv", 3),
    ]
    schema = ", ".join(
        f"{c} {'double' if c in ('List_Price', 'Discount', 'Sales', 'Profit') else 'int' if c == 'Quantity' else 'string'}"
        for c in RAW_COLUMNS
    )
    return spark.createDataFrame(rows, schema + ", source_file string, ingested_at timestamp")


def as_set(df):
    return sorted(map(tuple, df.select(*RAW_COLUMNS, "ingested_at").collect()), key=str)


def test_batch_cuts_and_reapplying_agree(spark, tmp_path):
    lines = deliveries(spark)
    once = BronzeMerge(spark, Layers(str(tmp_path / "a"), namespace="merge_a")).apply(lines)
    merge = BronzeMerge(spark, Layers(str(tmp_path / "b"), namespace="merge_b"))
    merge.apply(lines.where(F.col("ingested_at") < T0 + dt.timedelta(hours=2)))
    merge.apply(lines.where(F.col("ingested_at") >= T0 + dt.timedelta(hours=2)))
    twice = merge.apply(lines)
    assert as_set(once) == as_set(twice)
    got = {r.Order_ID: (r.Payment_Mode, r.Quantity) for r in once.collect()}
    assert got == {"1": ("Card", 3), "2": ("Unknown", 2), None: ("Cash", 4)}
