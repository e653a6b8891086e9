"""Parsing landed CSV files held as bytes in a table column, with native Spark expressions.

The landed objects are rows of (path, arrived_at, size_bytes, content). Each file is decoded as
UTF-8 (invalid files are skipped or quarantined), split into records at line ends outside double
quotes, and each record into fields at commas outside quotes. A field that starts with a quote runs
to its closing quote (``""`` inside is one quote, commas and line breaks are kept); text after the
closing quote is kept as is. An empty field is null. Cells bind by position to the 19 raw columns.

Every step is a regex or array expression evaluated in the JVM. Files are processed one row each,
so the work is spread over as many tasks as there are file partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.codec import DECIMAL_LITERAL, utf8_text
from basketry.schemas import RAW_COLUMNS, RAW_FIELDS

# One field: a quoted part (closing quote optional at the end of the file) plus any text after it,
# or an unquoted run, or nothing. A carriage return only ends a record before a line feed.
# Possessive quantifiers keep long fields from deep backtracking.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = r'(?:"(?:[^"]++|"")*+"?' + _PLAIN + r'|(?=[^,\r\n"]|\r(?!\n))' + _PLAIN + "|)"
# One record: fields separated by commas; line ends inside quoted parts belong to the record.
RECORD_PATTERN = _FIELD + r"(?:," + _FIELD + r")*+"
FIELD_PATTERN = r"," + "(" + _FIELD + ")"
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'

# The form accepted for Quantity; other numbers are decimal.
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"

_DOUBLE_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.DoubleType)]
_INT_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.IntegerType)]


# Most paths that are broadcast to choose landed files without moving their contents; beyond it
# the paths are joined with a shuffle instead.
BROADCAST_REPEATED_PATHS = 2_000_000


def beside_contents(keys: DataFrame, broadcast_limit: int = BROADCAST_REPEATED_PATHS) -> DataFrame:
    """``keys`` ready to be joined to files: broadcast, so that contents stay in place, if few enough."""
    return F.broadcast(keys) if keys.count() <= broadcast_limit else keys


def first_arrivals(files: DataFrame, broadcast_limit: int = BROADCAST_REPEATED_PATHS) -> DataFrame:
    """Each distinct path once, at its earliest arrival.

    Only paths that landed more than once need a choice. They are found from (path, arrived_at)
    alone, counted, and broadcast when there are at most ``broadcast_limit`` of them, so the rows
    with file contents are filtered in place. Only files of a path that landed several times at its
    earliest arrival are shuffled; the one with the least content is taken.
    """
    landings = files.groupBy("path", "arrived_at").agg(F.count(F.lit(1)).alias("_n"))
    repeated = (
        landings.groupBy("path")
        .agg(F.sum("_n").alias("_landings"), F.min(F.struct("arrived_at", "_n")).alias("_first"))
        .where(F.col("_landings") > 1)
        .select("path", F.col("_first.arrived_at").alias("_first"), (F.col("_first._n") > 1).alias("_tied"))
    )
    joined = files.join(beside_contents(repeated, broadcast_limit), "path", "left")
    first = joined.where(F.col("_first").isNull() | (F.col("arrived_at") == F.col("_first")))
    tied = F.coalesce("_tied", F.lit(False))
    one = F.row_number().over(Window.partitionBy("path").orderBy("content", *[c for c in files.columns if c != "content"]))
    chosen = first.where(tied).withColumn("_one", one).where(F.col("_one") == 1)
    return first.where(~tied).select(*files.columns).union(chosen.select(*files.columns))


def records(text: Column) -> Column:
    """Non-blank records of a CSV text (leading byte-order mark dropped), in file order."""
    body = F.regexp_replace(text, "^\ufeff", "")
    found = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0)
    return F.filter(found, lambda r: r != F.lit(""))


def fields(record: Column) -> Column:
    """Raw (still quoted) fields of one record."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field text: quotes of a quoted part removed, ``""`` read as one quote; empty becomes null."""
    inner = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _QUOTED, 2))).otherwise(field)
    return F.when(value != F.lit(""), value)


def split_files(files: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """One row per data record: ``source_path, arrived_at, record_number, raw_record, cells``.

    ``cells`` are the unquoted field values (nulls for empty fields). Files that are not valid UTF-8
    give no records (or, with ``keep_invalid``, one row with null record fields).
    """
    decoded = files.select(
        F.col("path").alias("source_path"), "arrived_at", utf8_text(F.col("content")).alias("_text")
    )
    if not keep_invalid:
        decoded = decoded.where(F.col("_text").isNotNull())
    with_records = decoded.select("source_path", "arrived_at", records(F.col("_text")).alias("_records"))
    exploded = with_records.select(
        "source_path", "arrived_at", F.posexplode(F.slice("_records", 2, 1 << 30)).alias("_i", "raw_record")
    )
    return exploded.select(
        "source_path",
        "arrived_at",
        (F.col("_i") + 1).cast("int").alias("record_number"),
        "raw_record",
        F.transform(fields(F.col("raw_record")), unquote).alias("cells"),
    )


def typed_cells(cells: Column) -> list[Column]:
    """The 19 raw columns from a cell array by position; malformed numbers become null."""
    out = []
    for i, (name, dtype) in enumerate(RAW_FIELDS):
        cell = F.get(cells, i)
        if name in _DOUBLE_COLUMNS:
            out.append(F.when(cell.rlike(DECIMAL_LITERAL), cell.try_cast("double")).alias(name))
        elif name in _INT_COLUMNS:
            out.append(F.when(cell.rlike(INTEGER_LITERAL), cell.try_cast("int")).alias(name))
        else:
            out.append(cell.cast(dtype).alias(name))
    return out


def scan_files(files: DataFrame) -> DataFrame:
    """Typed sales rows of every landed file at its first arrival, plus ``source_path``."""
    split = split_files(first_arrivals(files))
    return split.select(*typed_cells(F.col("cells")), "source_path")


def record_reason(cells: Column) -> Column:
    """Why a record is malformed (``field_count``, ``bad_number``) or null when it is valid."""
    bad_number = None
    for i, (name, _) in enumerate(RAW_FIELDS):
        cell = F.get(cells, i)
        if name in _DOUBLE_COLUMNS:
            term = cell.isNotNull() & ~cell.rlike(DECIMAL_LITERAL)
        elif name in _INT_COLUMNS:
            term = cell.isNotNull() & F.when(cell.rlike(INTEGER_LITERAL), cell).try_cast("int").isNull()
        else:
            continue
        bad_number = term if bad_number is None else bad_number | term
    return (
        F.when(F.size(cells) != F.lit(len(RAW_COLUMNS)), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """One row per data record with its reason (null when valid), plus one row per file problem.

    File problems have a null ``record_number``: ``encoding`` (not valid UTF-8) and ``header`` (the
    header fields are not exactly the 19 column names). Columns: ``source_path, record_number,
    reason, raw_record`` and, for records, the typed columns under ``row``.
    """
    firsts = first_arrivals(files)
    split = split_files(firsts)
    per_record = split.select(
        "source_path",
        "record_number",
        record_reason(F.col("cells")).alias("reason"),
        "raw_record",
        F.struct(*typed_cells(F.col("cells"))).alias("row"),
    )
    decoded = firsts.select(F.col("path").alias("source_path"), utf8_text(F.col("content")).alias("_text"))
    header = F.get(records(F.col("_text")), 0)
    expected = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    file_reason = (
        F.when(F.col("_text").isNull(), F.lit("encoding"))
        .when(header.isNotNull() & ~F.coalesce(F.transform(fields(header), unquote) == expected, F.lit(False)),
              F.lit("header"))
    )
    file_rows = decoded.select("source_path", file_reason.alias("reason")).where(F.col("reason").isNotNull())
    empty_row = F.lit(None).cast(per_record.schema["row"].dataType)
    return per_record.unionByName(
        file_rows.select(
            "source_path",
            F.lit(None).cast("int").alias("record_number"),
            "reason",
            F.lit(None).cast("string").alias("raw_record"),
            empty_row.alias("row"),
        )
    )
