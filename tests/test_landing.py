"""Arrival notifications, landed-file audits and CSV parsing of landed content."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from basketry.schemas import RAW_COLUMNS
from basketry.sources import landing, text_csv

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def events(spark, payloads):
    rows = [(i, T0 + dt.timedelta(hours=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "event_id long, received_at timestamp, payload string")


def record(key, bucket="landing"):
    obj = {} if key is None else {"key": key}
    return {"s3": {"bucket": {"name": bucket}, "object": obj}}


def test_notification_cases(spark):
    payloads = [
        "{}",
        json.dumps({"Records": []}),
        '{"Records": [',
        json.dumps({"Records": [record("a+b%2Bc.csv")]}),
        json.dumps({"Records": [record("100%.csv")]}),
        json.dumps({"Records": [record("x.csv"), record("y%20z.csv")]}),
        json.dumps({"Records": [record(None)]}),
        json.dumps({"Records": [record("%E0%A4%AC%E0%A4%BF.csv")]}),
    ]
    got = {(r.event_id, r.record_index): (r.object_key, r.uri, r.status)
           for r in landing.parse_notifications(events(spark, payloads)).collect()}
    assert got == {
        (0, None): (None, None, 400),
        (1, None): (None, None, 400),
        (2, None): (None, None, 500),
        (3, 0): ("a b+c.csv", "s3://landing/a b+c.csv", 200),
        (4, 0): ("100%.csv", "s3://landing/100%.csv", 200),
        (5, 0): ("x.csv", "s3://landing/x.csv", 200),
        (5, 1): ("y z.csv", "s3://landing/y z.csv", 200),
        (6, 0): (None, None, 500),
        (7, 0): ("बि.csv", "s3://landing/बि.csv", 200),
    }


def test_odd_records_harm_only_themselves(spark):
    """Deliberately odd notifications: values of other types, text behind the document, repeated documents."""
    good = json.dumps(record("a.csv"))
    payloads = [
        f'{{"Records": [{good}, 5, null, {json.dumps(record("b.csv", 5))}, {json.dumps(record(7))}]}}',
        f'{{"Records": [{good}]}} x', f'{{"Records": [{good}]}}, {{}}', "", None, '{"Records": 5}', '{"Records": null}', "[]", '"text"',
    ]
    got = [(r.event_id, r.record_index, r.bucket, r.object_key, r.status) for r in landing.parse_notifications(events(spark, payloads)).collect()]
    assert sorted(got, key=str) == sorted([
        (0, 0, "landing", "a.csv", 200), (0, 1, None, None, 500), (0, 2, None, None, 500), (0, 3, None, None, 500), (0, 4, "landing", None, 500),
        *((i, None, None, None, 500) for i in range(1, 5)), *((i, None, None, None, 400) for i in range(5, 9)),
    ], key=str)


def files(spark, items):
    rows = [(p, T0 + dt.timedelta(hours=h), len(b), bytearray(b)) for p, h, b in items]
    return spark.createDataFrame(rows, "path string, arrived_at timestamp, size_bytes long, content binary")


def test_file_audit(spark):
    long_text = ("é" * 150).encode("utf-8")
    df = files(spark, [("a.csv", 1, long_text), ("b.csv", 2, b"\xffA"), ("_c.csv", 3, b""),
                       ("d.csv", 4, b"\xef\xbb\xbfx\r\ny"), ("e.csv", 5, b"\xc0\xaf")])
    got = {r.path: (r.is_utf8, r.preview) for r in landing.audit_files(df).collect()}
    assert got == {"a.csv": (True, "é" * 100), "b.csv": (False, None), "_c.csv": (True, ""),
                   "d.csv": (True, "\ufeffx\r\ny"), "e.csv": (False, None)}


def test_handler_outcomes(spark):
    fs = files(spark, [("in/a.csv", 1, b"hello"), ("in/a.csv", 5, b"later"), ("in/bad.csv", 1, b"\xff")])
    ev = events(spark, [
        json.dumps({"Records": [record("in/a.csv")]}),
        "{}",
        json.dumps({"Records": [record("in/missing.csv")]}),
        json.dumps({"Records": [record("in/bad.csv")]}),
        json.dumps({"Records": [record("in/a.csv")]}),
    ])
    # received_at is T0 + event_id hours: event 0 precedes every landing, event 4 sees the first.
    got = {r.event_id: (r.status, r.size_bytes, r.preview) for r in landing.handler_outcomes(ev, fs).collect()}
    assert got == {0: (500, None, None), 1: (400, None, None), 2: (500, None, None), 3: (500, 1, None),
                   4: (200, 5, "hello")}


def test_reconcile_and_duplicates(spark):
    fs = files(spark, [("a.csv", 1, b"x"), ("a.csv", 2, b"x"), ("copy_of_a.csv", 3, b"x"), ("b.csv", 1, b"y")])
    ev = events(spark, [json.dumps({"Records": [record("a.csv")]}), json.dumps({"Records": [record("c.csv")]}),
                        json.dumps({"Records": [record("a.csv")]})])
    got = {r.name: (r.files, r.notifications, r.state) for r in landing.reconcile(ev, fs).collect()}
    assert got == {"a.csv": (2, 2, "ok"), "copy_of_a.csv": (1, 0, "not_announced"),
                   "b.csv": (1, 0, "not_announced"), "c.csv": (0, 1, "missing_object")}
    dup = landing.duplicate_contents(fs).collect()
    assert len(dup) == 1 and dup[0].deliveries == 3 and dup[0].paths == ["a.csv", "copy_of_a.csv"]


HEADER = ",".join(RAW_COLUMNS)


def line(**cells):
    return ",".join(cells.get(c, "") for c in RAW_COLUMNS)


def test_csv_parsing_cases(spark):
    quoted = line(Order_ID="1", Product_Name='"Pan, 5"" red"', Quantity="2", List_Price="10.5")
    multi = line(Order_ID="2", Product_Name='"two\nlines"', Quantity="2.0", Sales="bad")
    content_a = ("\ufeff" + HEADER + "\r\n" + quoted + "\r\n\r\n" + multi + "\r\n" + "3,x,y").encode("utf-8")
    long_row = line(Order_ID="4", Returned_Status="No") + ",extra,more"
    content_b = (HEADER.replace("_", " ") + "\n" + long_row + "\n" + '5,,"",,' ).encode("utf-8")
    fs = files(spark, [("a.csv", 1, content_a), ("b.csv", 2, content_b), ("a.csv", 9, b"ignored"),
                       ("bad.csv", 3, b"\xff\xfe")])
    got = {r.Order_ID: r for r in text_csv.scan_files(fs).collect()}
    assert set(got) == {"1", "2", "3", "4", "5"}
    assert got["1"].Product_Name == 'Pan, 5" red' and got["1"].Quantity == 2 and got["1"].List_Price == 10.5
    assert got["2"].Product_Name == "two\nlines" and got["2"].Quantity is None and got["2"].Sales is None
    assert (got["3"].Order_Date, got["3"].Ship_Date, got["3"].Customer_ID) == ("x", "y", None)
    assert got["4"].Returned_Status == "No"
    assert got["5"].Order_Date is None and got["5"].Ship_Date is None
    checked = text_csv.validate_files(fs).collect()
    reasons = {(r.source_path, r.record_number): r.reason for r in checked}
    assert reasons == {("a.csv", 1): None, ("a.csv", 2): "bad_number", ("a.csv", 3): "field_count",
                       ("b.csv", 1): "field_count", ("b.csv", 2): "field_count",
                       ("b.csv", None): "header", ("bad.csv", None): "encoding"}
    raw = {(r.source_path, r.record_number): r.raw_record for r in checked}
    assert raw[("a.csv", 2)] == multi


def test_csv_long_quoted_field_does_not_overflow(spark):
    big = '"' + ("word, " * 20000) + '"'
    content = (HEADER + "\n" + line(Order_ID="1", Product_Name=big)).encode("utf-8")
    got = text_csv.scan_files(files(spark, [("big.csv", 1, content)])).select(F.length("Product_Name")).first()[0]
    assert got == len("word, " * 20000)


def test_paths_that_land_twice_at_one_time_are_read_once(spark):
    landed = files(spark, [("a.csv", 1, b"h\n1\n"), ("a.csv", 1, b"h\n1\n"), ("a.csv", 2, b"h\n2\n"), ("b.csv", 3, b"h\n3\n"), ("c.csv", 1, b"y"), ("c.csv", 1, b"x")])
    for limit in (0, 10):
        first = text_csv.first_arrivals(landed, limit)
        assert first.columns == landed.columns
        assert sorted((r.path, bytes(r.content)) for r in first.collect()) == [("a.csv", b"h\n1\n"), ("b.csv", b"h\n3\n"), ("c.csv", b"x")]


def test_line_ends_and_numbers_are_exact(spark):
    content = 'h\r\na\rb,"5\n"\r\n\r\n"x\r\ny"\rz,"5"\n\rc\r'.encode()
    rows = text_csv.split_files(files(spark, [("a.csv", 1, content)])).orderBy("record_number").collect()
    assert [r.cells for r in rows] == [["a\rb", "5\n"], ["x\r\ny\rz", "5"], ["\rc\r"]]
    numbers = spark.createDataFrame([("5",), ("5\n",), ("-1.5e3",), ("NaN",), ("5d",)], "t string")
    assert [r[0] for r in numbers.select(F.col("t").rlike(text_csv.DECIMAL_LITERAL)).collect()] == [True, False, True, False, False]
