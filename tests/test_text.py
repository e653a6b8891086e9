"""Tokenizing and positional field extraction of product names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.functions.text import product_fields, tokenize

# Product names made up for the test, with the fields the positional rules give them.
CASES = [
    (None, "UNKNOWN_BRAND", "Unknown_Item", "Standard_Spec"),
    ("", "UNKNOWN_BRAND", "Unknown_Item", "Standard_Spec"),
    ("   ", "GENERIC", "General_merchandise", "Standard"),
    ("--", "GENERIC", "General_merchandise", "Standard"),
    ("Kettle", "KETTLE", "General_merchandise", "Standard"),
    ("acme KETTLE", "ACME", "Kettle", "Standard"),
    ("Acme kettle, Steel (1.5L)", "ACME", "Kettle", "Steel_1.5L"),
    ("Acme T-Shirt XL", "ACME", "T", "Shirt_XL"),
    ("A & B + C", "A", "B", "+_C"),
    ("Levi's Jeans", "LEVI", "S", "Jeans"),
    ("Acme Phone 128GB", "ACME", "Phone", "128GB"),
    ("Acme  Kettle", "ACME", "Kettle", "Standard"),
    ("टाटा चाय 250g", "टाटा", "चाय", "250g"),
    ("straße Bag", "STRASSE", "Bag", "Standard"),
]


def test_product_fields_table(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "name string")
    got = df.select("name", product_fields(F.col("name")).alias("f")).select("name", "f.*").collect()
    assert [(r.name, r.Brand, r.Product_Type, r.Attributes) for r in got] == CASES


@pytest.mark.parametrize(
    "name,tokens",
    [
        ("Acme T-Shirt XL", ["Acme", "T", "Shirt", "XL"]),
        ("Kettle (1.5L)", ["Kettle", "1.5L"]),
        ("A & B + C", ["A", "B", "+", "C"]),
        ("Price 1,299 only!!", ["Price", "1,299", "only"]),
        ("", []),
        ("--", []),
        (None, None),
    ],
)
def test_tokenize(spark, name, tokens):
    df = spark.createDataFrame([(name,)], "name string")
    assert df.select(tokenize(F.col("name")).alias("t")).first().t == tokens


def test_fallback_rate_counts_blank_names_not_missing_ones(spark):
    from basketry.operators.enrich import enrichment_quality, flatten_tokens

    df = spark.createDataFrame([(c[0],) for c in CASES[:13]], "Product_Name string")
    q = enrichment_quality(flatten_tokens(df)).first()
    assert (q.total_records_tokenized, q.general_merchandise_fallbacks, q.fallback_rate_percentage) == (13, 3, 23.08)


def test_enrichment_quality_empty(spark):
    from basketry.operators.enrich import enrichment_quality, flatten_tokens

    df = spark.createDataFrame([], "Product_Name string")
    q = enrichment_quality(flatten_tokens(df)).first()
    assert (q.total_records_tokenized, q.general_merchandise_fallbacks, q.fallback_rate_percentage) == (0, 0, 0.0)


def test_product_master_counts_before_it_collects(spark, capsys):
    from basketry.operators.enrich import product_master

    # Sales lines made up for the test.
    rows = [("Pan - Red", "Cookware", "1"), ("PAN red", "Kitchen", "1"), ("Pan - Red", None, "2"), ("Pan - Red", "Kitchen", None),
            ("PAN red", "Cookware", "3"), ("PAN red", "", "3"), ("Mug", None, None), (" ", "Cookware", "4"), (None, "Cookware", "5")]
    found = product_master(spark.createDataFrame(rows, "Product_Name string, Sub_Category string, Order_ID string"))
    assert sorted(map(tuple, found.collect())) == [
        ("MUG", "Mug", ["Mug"], None, 1, 0), ("PAN RED", "PAN red", ["PAN red", "Pan - Red"], "Cookware", 6, 3)]
    # Spellings and categories collected for every single order would grow with the orders.
    capsys.readouterr()
    found.explain()
    first = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line][-1]
    assert "partial_count" in first and "collect" not in first and "mode" not in first
