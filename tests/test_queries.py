"""Registered jobs against their independent SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from basketry.operators import baskets, recommend
from basketry.plans import jobs

TABLES = ["order_lines", "landing_files", "landing_events", "stage_runs"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return "inf" if math.isinf(v) and v > 0 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def test_one_hot_names_stay_apart_without_case(spark, tmp_path):
    from basketry.operators import baskets

    rows = spark.createDataFrame([("a", ["Audio", "audio"]), ("b", ["audio", "audio_2"])], "Order_ID string, items array<string>")
    matrix = baskets.one_hot(rows)
    assert matrix.columns == ["Order_ID", "Audio", "audio_3", "audio_2"]
    matrix.write.parquet(str(tmp_path / "matrix"))
    assert {tuple(r) for r in matrix.collect()} == {("a", True, True, False), ("b", False, True, True)}


def test_normalized_items_and_follow_ups(spark):
    from pyspark.sql import functions as F

    from basketry.operators import baskets

    names = spark.createDataFrame([("Bags",), ("  bags\t",), ("Straße",), ("STRASSE",), (" 　",), (None,)], "v string")
    found = [r[0] for r in names.select(baskets.normalized_item(F.col("v"))).collect()]
    assert found == ["bags", "bags", "strasse", "strasse", "", None]
    rows = [("c", "x", 1), ("c", "y", 2), ("c", "x", 3), ("d", "x", 1), ("d", "y", 1), ("e", "y", 5), (None, "x", 1), ("e", "", 9)]
    pairs = baskets.follow_ups(spark.createDataFrame(rows, "c string, i string, d int"), "c", "i", "d").collect()
    assert {tuple(r)[:5] for r in pairs} == {("x", "y", 1, 1 / 3, 0.5), ("x", "x", 1, 1 / 3, 0.5), ("y", "x", 1, 1 / 3, 1 / 3)}
