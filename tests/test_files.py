"""Reading sales files from folders: batch CSV reader and the landed-file stream."""

from __future__ import annotations

from basketry.schemas import RAW_COLUMNS
from basketry.sources.files import landed_files_stream, read_sales_csv
from basketry.streaming import jobs as sj

HEADER = ",".join(RAW_COLUMNS)


def write(path, text):
    path.write_bytes(text.encode("utf-8"))


def test_read_sales_csv_binds_by_position(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # Lines made up for the test: a quoted comma, a bad integer, a short row and an empty field.
    write(folder / "a.csv", HEADER.replace("_", " ") + "\n"
          + '1,2024-01-01,,,,,,,,,Paper,"Pen, blue",1.5,,2.0,,,UPI,No\n'
          + "2,x,y\n")
    got = {r.Order_ID: r for r in read_sales_csv(spark, str(folder)).collect()}
    assert got["1"].Product_Name == "Pen, blue" and got["1"].Quantity is None and got["1"].List_Price == 1.5
    assert got["1"].Ship_Date is None and got["1"].source_path.endswith("a.csv")
    assert (got["2"].Order_Date, got["2"].Ship_Date, got["2"].Returned_Status) == ("x", "y", None)


def test_landed_files_stream_feeds_ingestion(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    write(folder / "a.csv", HEADER + "\n1,,,,,,,,,,Paper,Pen,,,,,,,\n")
    root, checkpoint = str(tmp_path / "raw"), str(tmp_path / "ck")
    sj.ingest_files(landed_files_stream(spark, str(folder)), root, checkpoint).awaitTermination()
    write(folder / "b.csv", HEADER + "\n2,,,,,,,,,,Bags,Tote,,,,,,,\n")
    sj.ingest_files(landed_files_stream(spark, str(folder)), root, checkpoint).awaitTermination()
    sj.ingest_files(landed_files_stream(spark, str(folder)), root, checkpoint).awaitTermination()
    got = sorted((r.Order_ID, r.Product_Name) for r in spark.read.parquet(root).collect())
    assert got == [("1", "Pen"), ("2", "Tote")]
