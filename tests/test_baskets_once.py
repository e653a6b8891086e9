"""Baskets are built once, from the columns that decide them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketry.operators import clean
from basketry.plans import jobs
from basketry.schemas import RAW_COLUMNS, RAW_SCHEMA


def made_lines(spark):
    # Sales lines made up here, with few values, so that many share a key and differ late or not at all.
    made = random.Random(3)
    rows = [tuple(None if made.random() < 0.2 else made.choice(("", "a", "B")) for _ in RAW_COLUMNS) for _ in range(400)]
    texts = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in RAW_COLUMNS))
    return texts.select(*(F.length(f.name).cast(f.dataType).alias(f.name) if f.dataType.simpleString() != "string" else F.col(f.name) for f in RAW_SCHEMA))


def test_basket_matrix_reads_stored_baskets(spark, tmp_path):
    lines = made_lines(spark)
    lines.write.parquet(str(tmp_path / "order_lines.parquet"))
    matrix = jobs.basket_one_hot(spark, str(tmp_path))
    assert matrix.columns == ["Order_ID", "B", "a"] and matrix.count() == lines.select("Order_ID").distinct().count()
    assert "Window" not in matrix._jdf.queryExecution().toString()


def test_fewer_columns_leave_the_same_rows(spark):
    lines = made_lines(spark)
    for last in ("Customer_ID", "Sub_Category", "Product_Name"):
        part = clean.bronze_rows(lines, last)
        assert set(part.columns) < set(RAW_COLUMNS)
        whole = clean.bronze_rows(lines).select(*part.columns)
        assert sorted(map(str, part.collect())) == sorted(map(str, whole.collect()))
