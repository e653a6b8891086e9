"""Product entities: learned from annotated names, measured on names whose annotation was withheld."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import entities


def _spans(row):
    found = sorted((e.start, e.label, row.product_name[e.start : e.end]) for e in row.entities)
    first = [next((text for _, label, text in found if label == kind), None) for kind in ("BRAND", "TYPE")]
    return (*first, [text for _, label, text in found if label == "ATTRIBUTE"])


def test_withheld_names_are_recognised(spark, data_root):
    marked = spark.read.parquet(f"{data_root}/sf0.001/name_annotations.parquet")
    withheld = F.crc32(F.encode("product_name", "utf-8")) % 10 == 4
    known = marked.withColumn("entities", F.when(~withheld, F.col("entities")))
    names = marked.select("product_name").union(spark.createDataFrame([("-- !",), ("",), (None,)], "product_name string"))
    found = {r.Product_Name: r for r in entities.extract_entities(names, known).collect()}
    assert None not in found and tuple(found["-- !"])[1:] == (None, None, []) == tuple(found[""])[1:]
    truth: dict[str, list] = {}
    for row in marked.where(withheld & F.col("entities").isNotNull()).collect():
        truth.setdefault(row.product_name, []).append(_spans(row))
    for part, least in enumerate((0.9, 0.9, 0.8)):
        right = sum(any(t[part] == found[name][part + 1] for t in given) for name, given in truth.items())
        assert right >= least * len(truth)


def test_nothing_to_learn_from_is_an_error(spark):
    marked = spark.createDataFrame([("Tea", None)], "product_name string, entities array<struct<label:string,start:int,end:int>>")
    with pytest.raises(ValueError, match="no annotated"):
        entities.extract_entities(marked.select("product_name"), marked)
