"""Cleaning: de-duplication, defaults, noise columns, audits and column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import clean
from basketry.schemas import RAW_COLUMNS, RAW_SCHEMA


def raw_rows(spark, rows):
    """Sales lines made up for the test: dicts of the columns that matter, other columns null."""
    full = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_survivor_is_first_by_other_columns_nulls_last(spark):
    df = raw_rows(spark, [
        {"Order_ID": "1", "Product_Name": "Pen", "Order_Date": None, "Quantity": 1},
        {"Order_ID": "1", "Product_Name": "Pen", "Order_Date": "2024-01-02", "Quantity": 5},
        {"Order_ID": "1", "Product_Name": "Pen", "Order_Date": "2024-01-02", "Quantity": 3},
        {"Order_ID": "1", "Product_Name": "pen", "Quantity": 9},
        {"Order_ID": None, "Product_Name": None, "Quantity": 2},
        {"Order_ID": None, "Product_Name": None, "Quantity": None},
    ])
    got = {(r.Order_ID, r.Product_Name): (r.Order_Date, r.Quantity) for r in clean.dedupe(df).collect()}
    assert got == {("1", "Pen"): ("2024-01-02", 3), ("1", "pen"): (None, 9), (None, None): (None, 2)}


def test_bronze_fills_after_choosing_and_is_idempotent(spark):
    df = raw_rows(spark, [
        {"Order_ID": "1", "Product_Name": "Pen", "Payment_Mode": None, "Returned_Status": None},
        {"Order_ID": "1", "Product_Name": "Pen", "Payment_Mode": "", "Returned_Status": "Yes"},
        {"Order_ID": "2", "Product_Name": "Cup", "Payment_Mode": "upi", "Returned_Status": None},
    ])
    bronze = clean.bronze_rows(df)
    got = {r.Order_ID: (r.Payment_Mode, r.Returned_Status) for r in bronze.collect()}
    assert got == {"1": ("", "Yes"), "2": ("upi", "No")}
    again = clean.bronze_rows(bronze)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, bronze.collect()), key=str)
    assert bronze.columns == RAW_COLUMNS


def test_drop_noise_only_listed_columns(spark):
    df = spark.createDataFrame([(1, "x", None, None)], "a int, noise_field string, empty string, unnamed string")
    assert clean.drop_noise(df).columns == ["a", "empty"]
    assert clean.drop_noise(df.select("a")).columns == ["a"]


def test_audits_on_empty_input(spark):
    empty = raw_rows(spark, [])
    audit = clean.dedupe_audit(empty).first()
    assert tuple(audit) == (0, 0, 0)
    fills = {r.column_name: tuple(r)[1:] for r in clean.fill_audit(empty).collect()}
    assert fills == {"Payment_Mode": ("Unknown", 0, 0, 0.0), "Returned_Status": ("No", 0, 0, 0.0)}
    profile = clean.null_column_profile(empty).collect()
    assert len(profile) == 19 and all(r.all_empty for r in profile)


def test_dedupe_audit_counts_null_keys_once(spark):
    df = raw_rows(spark, [{"Order_ID": None, "Product_Name": None}] * 3 + [{"Order_ID": "1", "Product_Name": "a"}])
    assert tuple(clean.dedupe_audit(df).first()) == (4, 2, 2)


def test_null_profile_blanks(spark):
    df = spark.createDataFrame([(" \t", 1), ("", None), (None, 2), ("x", 3)], "s string, n int")
    got = {r.column_name: (r.rows, r.nulls, r.blanks, r.all_empty) for r in clean.null_column_profile(df).collect()}
    assert got == {"s": (4, 1, 2, False), "n": (4, 1, 0, False)}


def test_sanitize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`Order ID` int, `Sub Category` int")
    assert clean.sanitize_columns(df).columns == ["Order_ID", "Sub_Category"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `A_b` int")
    with pytest.raises(ValueError):
        clean.sanitize_columns(clash)


def test_fill_defaults_keeps_rows_and_blanks(spark):
    df = spark.createDataFrame([(None, None), ("", " "), (None, "No")], "Payment_Mode string, Returned_Status string")
    got = [tuple(r) for r in clean.fill_defaults(df).collect()]
    assert got == [("Unknown", "No"), ("", " "), ("Unknown", "No")]
    assert clean.fill_defaults(df).where(F.col("Payment_Mode").isNull()).count() == 0
