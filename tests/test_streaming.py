"""Streaming jobs: restarts, batch boundaries and agreement with the batch operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketry.operators.clean import dedupe
from basketry.schemas import LINE_KEY
from basketry.streaming import jobs as sj

T0 = dt.datetime(2024, 1, 1)


def run_slices(spark, tmp_path, table, time_col, cuts, start):
    """Append the table in time slices to a folder and restart the stream after each slice."""
    incoming = str(tmp_path / "incoming")
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = table
        if lo is not None:
            part = part.where(F.col(time_col) >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col(time_col) < F.lit(hi))
        part.write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(table.schema).parquet(incoming)
        start(stream, str(tmp_path / "checkpoint")).awaitTermination()


def lines(spark):
    # Sales lines made up for the test: repeats, late copies and null keys.
    rows = [
        ("1", "Pen", "Paper", T0 + dt.timedelta(hours=1)),
        ("1", "Pen", "Paper", T0 + dt.timedelta(hours=5)),
        ("1", "Cup", "Cookware", T0 + dt.timedelta(hours=2)),
        (None, None, "Paper", T0 + dt.timedelta(hours=3)),
        (None, None, "Bags", T0 + dt.timedelta(hours=7)),
        ("2", "Pen", "Paper", T0 + dt.timedelta(hours=6)),
        ("2", "Pen", None, T0 + dt.timedelta(hours=8)),
        ("3", "Mug", "", T0 + dt.timedelta(hours=8)),
    ]
    return spark.createDataFrame(rows, "Order_ID string, Product_Name string, Sub_Category string, ingested_at timestamp")


def test_stream_dedupe_matches_batch_and_survives_restarts(spark, tmp_path):
    table = lines(spark)
    sink = str(tmp_path / "sink")
    cuts = [T0 + dt.timedelta(hours=4), T0 + dt.timedelta(hours=6, minutes=30)]
    run_slices(spark, tmp_path, table, "ingested_at", cuts,
               lambda s, ck: sj.dedupe_lines(s, sink, ck, LINE_KEY))
    # A run with nothing new adds nothing.
    stream = spark.readStream.schema(table.schema).parquet(str(tmp_path / "incoming"))
    sj.dedupe_lines(stream, sink, str(tmp_path / "checkpoint"), LINE_KEY).awaitTermination()
    got = sorted(map(tuple, sj.read_sink(spark, sink).select(*table.columns).collect()), key=str)
    expected = dedupe(table, LINE_KEY, order_by=["ingested_at", "Sub_Category"]).select(*table.columns)
    assert got == sorted(map(tuple, expected.collect()), key=str)


def test_stream_dedupe_keeps_no_rows_in_memory(spark, tmp_path):
    table, sink = lines(spark), str(tmp_path / "sink")
    run_slices(spark, tmp_path, table, "ingested_at", [T0 + dt.timedelta(hours=4)], lambda s, ck: sj.dedupe_lines(s, sink, ck, LINE_KEY))
    assert sj.read_sink(spark, sink).count() == table.select(*LINE_KEY).distinct().count()
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_item_counts_independent_of_batches(spark, tmp_path):
    table = lines(spark)
    sink = str(tmp_path / "counts")
    run_slices(spark, tmp_path, table, "ingested_at", [T0 + dt.timedelta(hours=3)],
               lambda s, ck: sj.item_order_counts(s, sink, ck))
    got = {r.item: r.orders for r in sj.latest_counts(spark, sink).collect()}
    assert got == {"Paper": 3, "Cookware": 1, "Bags": 1}


def test_ingest_files_once_per_path(spark, tmp_path):
    header = "Order_ID,Order_Date,Ship_Date,Customer_ID,Customer_Name,Segment,City,State,Region,Category," \
             "Sub_Category,Product_Name,List_Price,Discount,Quantity,Sales,Profit,Payment_Mode,Returned_Status"
    rows = [
        ("a.csv", T0, header + "\n1,,,,,,,,,,Paper,Pen,,,,,,,"),
        ("a.csv", T0, header + "\n1,,,,,,,,,,Paper,Pen,,,,,,,"),
        ("b.csv", T0 + dt.timedelta(hours=2), header + "\n2,,,,,,,,,,Bags,Tote,,,,,,,\n1,,,,,,,,,,Cups,Pen,,,,,,,"),
        ("a.csv", T0 + dt.timedelta(hours=3), header + "\n9,,,,,,,,,,Paper,Pen,,,,,,,"),
        ("e.csv", T0 + dt.timedelta(hours=1), ""),
        ("e.csv", T0 + dt.timedelta(hours=4), header + "\n7,,,,,,,,,,Paper,Pen,,,,,,,"),
    ]
    table = spark.createDataFrame(
        [(p, t, len(c.encode()), bytearray(c.encode())) for p, t, c in rows],
        "path string, arrived_at timestamp, size_bytes long, content binary",
    )
    root = str(tmp_path / "raw")
    run_slices(spark, tmp_path, table, "arrived_at", [T0 + dt.timedelta(hours=1, minutes=30)],
               lambda s, ck: sj.ingest_files(s, root, ck))
    got = sorted((r.Order_ID, r.source_path) for r in spark.read.parquet(root).collect())
    assert got == [("1", "a.csv"), ("1", "b.csv"), ("2", "b.csv")]
    bronze_root = str(tmp_path / "load")
    run_slices(spark, tmp_path / "second", table, "arrived_at", [T0 + dt.timedelta(hours=1, minutes=30)],
               lambda s, ck: sj.files_to_bronze(s, bronze_root, ck))
    loaded = {(r.Order_ID, r.Product_Name): (r.Sub_Category, r.Payment_Mode)
              for r in sj.read_sink(spark, f"{bronze_root}/bronze").collect()}
    assert loaded == {("1", "Pen"): ("Paper", "Unknown"), ("2", "Tote"): ("Bags", "Unknown")}
