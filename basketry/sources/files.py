"""Reading sales files straight from storage folders, in batch or as a stream of arrivals.

``read_sales_csv`` uses Spark's CSV reader under the fixed 19-column schema: cells bind by
position, the header line of every file is skipped, malformed cells become null and the row stays.
Without ``multiline`` the reader splits large files across tasks; turn it on only for feeds whose
quoted fields hold line breaks (each file is then read by one task).

``landed_files_stream`` turns a landing folder into the stream of (path, arrived_at, size_bytes,
content) rows that the ingestion and audit jobs in ``basketry.streaming`` consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.schemas import RAW_SCHEMA

# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Reader options matching the landed feed: a header line, RFC 4180 quoting ("" inside quotes),
# empty fields as null, nothing trimmed.
SALES_CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_sales_csv(spark: SparkSession, path: str | list[str], multiline: bool = False, **options: str) -> DataFrame:
    """Sales lines of every CSV file under ``path`` with the 19 raw columns plus ``source_path``."""
    opts = dict(SALES_CSV_OPTIONS, multiLine=str(multiline).lower(), **options)
    df = spark.read.options(**opts).schema(RAW_SCHEMA).csv(path)
    return df.select("*", F.col("_metadata.file_path").alias("source_path"))


def stream_sales_csv(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                     **options: str) -> DataFrame:
    """The same reading as a stream: each new file in ``folder`` is read once (tracked by the checkpoint)."""
    reader = spark.readStream.options(**dict(SALES_CSV_OPTIONS, **options)).schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder).select("*", F.col("_metadata.file_path").alias("source_path"))


def landed_files_stream(spark: SparkSession, folder: str, pattern: str = "*",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New objects of a landing folder as (path, arrived_at, size_bytes, content) rows.

    Spark's binary file source skips files whose names start with ``_`` or ``.``; name such files
    differently or read them with a batch job.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(folder)
    return raw.select(
        F.col("path"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("length").alias("size_bytes"),
        F.col("content"),
    )
