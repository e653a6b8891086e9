"""Arrival notifications and landed objects: parsing, auditing, reconciling and the handler outcome.

Notifications are JSON documents with a ``Records`` array, each record naming a bucket and a
URL-encoded object key. Landed objects are rows of (path, arrived_at, size_bytes, content). All
steps are joins and aggregations on keys; file contents never travel through a shuffle, only their
small derived columns (validity, preview, digest) do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.codec import PREVIEW_CHARS, preview, url_decode_key, utf8_text
from basketry.sources.text_csv import beside_contents

OK, NO_RECORDS, FAILED = 200, 400, 500


def parse_notifications(events: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of every notification, with its index, bucket, decoded key, URI and status.

    Valid JSON without records gives one row with a null index and status 400; invalid JSON one
    such row with status 500; a record whose bucket or key is missing or no string status 500 with
    null key and URI. Payloads are read as variants, so an odd record leaves the others as they are.
    """
    # Between brackets, text behind a document makes it invalid, and a second one shows in the count.
    document = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit("]")))
    parsed = events.select("event_id", *keep, F.try_variant_get(document, "$", "array<variant>").alias("_documents"))
    valid = F.coalesce(F.size("_documents") == 1, F.lit(False))
    records = F.try_variant_get(F.when(valid, F.col("_documents")[0]), "$.Records", "array<variant>")
    rows = parsed.select("event_id", *keep, valid.alias("_valid"), F.posexplode_outer(records).alias("record_index", "_r"))
    rows = rows.select("event_id", *keep, "_valid", "record_index", _string_at("$.s3.bucket.name").alias("bucket"),
                       _string_at("$.s3.object.key").alias("_key"))
    has_record = F.col("record_index").isNotNull()
    complete = has_record & F.col("bucket").isNotNull() & F.col("_key").isNotNull()
    status = F.when(complete, OK).when(F.col("_valid") & ~has_record, NO_RECORDS).otherwise(FAILED)
    decoded = F.when(complete, url_decode_key(F.col("_key")))
    return rows.select(
        "event_id",
        *keep,
        F.col("record_index").cast("int").alias("record_index"),
        "bucket",
        decoded.alias("object_key"),
        F.when(complete, F.concat(F.lit("s3://"), "bucket", F.lit("/"), decoded)).alias("uri"),
        status.cast("int").alias("status"),
    )


def _string_at(path: str) -> Column:
    """The string at a path of a record; null if there is none or something else."""
    kind = F.schema_of_variant(F.try_variant_get("_r", path, "variant"))
    return F.when(kind == "STRING", F.try_variant_get("_r", path, "string"))


def audit_files(files: DataFrame, chars: int = PREVIEW_CHARS) -> DataFrame:
    """Per landed object: UTF-8 validity and the first ``chars`` characters (null when invalid)."""
    text = utf8_text(F.col("content"))
    return files.select(
        "path", "arrived_at", "size_bytes",
        text.isNotNull().alias("is_utf8"),
        preview(text, chars).alias("preview"),
    )


def handler_outcomes(events: DataFrame, files: DataFrame, chars: int = PREVIEW_CHARS) -> DataFrame:
    """The arrival handler per notification: status, URI, object size and preview of record 0.

    The object is the latest landing of the decoded key's path at or before the notification was
    received (the bucket is not compared). Status 400 without records; 500 for an invalid payload
    or record, a missing object or content that is not UTF-8; else 200 with the preview.
    """
    first = parse_notifications(events, keep=("received_at",)).where(
        F.col("record_index").isNull() | (F.col("record_index") == 0)
    )
    audited = audit_files(files, chars).select(
        F.col("path").alias("_path"), F.col("arrived_at").alias("_arrived_at"),
        F.col("size_bytes").alias("_size"), F.col("is_utf8").alias("_utf8"), F.col("preview").alias("_preview"),
    )
    cond = (F.col("object_key") == F.col("_path")) & (F.col("_arrived_at") <= F.col("received_at"))
    matched = first.join(audited, cond, "left")
    best = matched.groupBy("event_id").agg(
        F.first("status").alias("status0"),
        F.first("uri").alias("uri"),
        F.max_by(F.struct("_size", "_utf8", "_preview"), "_arrived_at").alias("_obj"),
        F.max("_arrived_at").alias("_found"),
    )
    status = (
        F.when(F.col("status0") != OK, F.col("status0"))
        .when(F.col("_found").isNull(), F.lit(FAILED))
        .when(~F.col("_obj._utf8"), F.lit(FAILED))
        .otherwise(F.lit(OK))
    )
    return best.select(
        "event_id",
        status.cast("int").alias("status"),
        "uri",
        F.col("_obj._size").cast("bigint").alias("size_bytes"),
        F.when(status == OK, F.col("_obj._preview")).alias("preview"),
    )


def announced_files(events: DataFrame, files: DataFrame) -> DataFrame:
    """The landed files that notifications announce by their first record, each once.

    A notification means the latest landing of its key's path at or before it was received, and all
    of several that landed at that same time.
    """
    keys = parse_notifications(events, keep=("received_at",)).where((F.col("record_index") == 0) & (F.col("status") == OK))
    landed = files.select("path", "arrived_at").distinct()
    found = keys.join(landed, (F.col("object_key") == F.col("path")) & (F.col("arrived_at") <= F.col("received_at")))
    wanted = found.groupBy("event_id", "path").agg(F.max("arrived_at").alias("arrived_at"))
    return files.join(beside_contents(wanted.select("path", "arrived_at").distinct()), ["path", "arrived_at"], "left_semi")


def reconcile(events: DataFrame, files: DataFrame) -> DataFrame:
    """Per object name: landed copies, announcing notifications, and whether both sides exist."""
    announced = (
        parse_notifications(events)
        .where(F.col("status") == OK)
        .groupBy(F.col("object_key").alias("name"))
        .agg(F.count_distinct("event_id").alias("notifications"))
    )
    landed = files.groupBy(F.col("path").alias("name")).agg(F.count(F.lit(1)).alias("files"))
    both = landed.join(announced, "name", "full")
    files_n = F.coalesce(F.col("files"), F.lit(0)).cast("bigint")
    notes_n = F.coalesce(F.col("notifications"), F.lit(0)).cast("bigint")
    state = F.when((files_n > 0) & (notes_n > 0), F.lit("ok")).when(notes_n == 0, F.lit("not_announced")).otherwise(
        F.lit("missing_object")
    )
    return both.select("name", files_n.alias("files"), notes_n.alias("notifications"), state.alias("state"))


def duplicate_contents(files: DataFrame) -> DataFrame:
    """Non-empty contents landed two or more times, under the same or other paths.

    The SHA-256 digest is computed where the file is read; only the digest, path and times are
    shuffled.
    """
    digests = files.where(F.length("content") > 0).select(
        F.sha2(F.col("content"), 256).alias("content_sha256"),
        F.length("content").cast("bigint").alias("size_bytes"),
        "path", "arrived_at",
    )
    grouped = digests.groupBy("content_sha256").agg(
        F.max("size_bytes").alias("size_bytes"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.array_sort(F.collect_set("path")).alias("paths"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return grouped.where(F.col("deliveries") >= 2)


# Independent SQL (DuckDB) for the file audit (valid UTF-8 detected by a failing decode).
LANDING_FILE_AUDIT_SQL = """
SELECT path, arrived_at, size_bytes, TRY(decode(content)) IS NOT NULL AS is_utf8,
       substr(TRY(decode(content)), 1, 100) AS preview
FROM landing_files
"""

# Independent SQL (DuckDB) for repeated deliveries of the same bytes.
DUPLICATE_DELIVERIES_SQL = """
SELECT lower(sha256(content)) AS content_sha256, CAST(max(octet_length(content)) AS BIGINT) AS size_bytes,
       CAST(count(*) AS BIGINT) AS deliveries, list_sort(list_distinct(list(path))) AS paths,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM landing_files WHERE octet_length(content) > 0
GROUP BY 1 HAVING count(*) >= 2
"""

# Independent SQL (DuckDB) for parsed notification records. Keys are decoded with DuckDB's
# url_decode after '+' becomes a space and a bare '%' is escaped.
LANDING_EVENTS_PARSE_SQL = """
WITH p AS (
  SELECT event_id, json_valid(payload) AS valid,
         CASE WHEN json_valid(payload) THEN json_extract(payload, '$.Records') END AS recs
  FROM landing_events
),
r AS (
  SELECT event_id, valid, recs,
         CASE WHEN valid AND json_type(recs) = 'ARRAY' AND json_array_length(recs) > 0
              THEN range(CAST(json_array_length(recs) AS BIGINT)) ELSE [NULL] END AS idxs
  FROM p
),
e AS (SELECT event_id, valid, recs, unnest(idxs) AS i FROM r),
f AS (
  SELECT event_id, valid, i,
         CASE WHEN json_type(recs, '$[' || i || '].s3.bucket.name') = 'VARCHAR'
              THEN json_extract_string(recs, '$[' || i || '].s3.bucket.name') END AS bucket,
         CASE WHEN json_type(recs, '$[' || i || '].s3.object.key') = 'VARCHAR'
              THEN json_extract_string(recs, '$[' || i || '].s3.object.key') END AS k
  FROM e
)
SELECT event_id, CAST(i AS INTEGER) AS record_index, bucket,
       CASE WHEN i IS NOT NULL AND bucket IS NOT NULL AND k IS NOT NULL
            THEN url_decode(regexp_replace(replace(k, '+', ' '), '%([0-9A-Fa-f]?)([^0-9A-Fa-f]|$)', '%25\\1\\2', 'g')) END AS object_key,
       CASE WHEN i IS NOT NULL AND bucket IS NOT NULL AND k IS NOT NULL
            THEN 's3://' || bucket || '/' ||
                 url_decode(regexp_replace(replace(k, '+', ' '), '%([0-9A-Fa-f]?)([^0-9A-Fa-f]|$)', '%25\\1\\2', 'g')) END AS uri,
       CASE WHEN NOT valid THEN 500 WHEN i IS NULL THEN 400
            WHEN bucket IS NOT NULL AND k IS NOT NULL THEN 200 ELSE 500 END AS status
FROM f
"""
