"""Cleaning of raw sales lines: de-duplication, default filling, noise columns, audits, profiles.

De-duplication keeps the first row of each ``(Order_ID, Product_Name)`` group by a total order of
the remaining columns. It is written as ``row_number() = 1`` over the key, which Spark executes as
a partial window group limit in every map task, a shuffle on the key, and a final limit, so a key
that holds a large share of all rows (for example the null key) is cut to one row per task before
the shuffle and never gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.text import is_blank
from basketry.schemas import FILL_DEFAULTS, LINE_KEY, NOISE_COLUMNS, RAW_COLUMNS


def dedupe(
    df: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (null matches null, exact text comparison).

    The survivor is the first row of its group when ordered by ``order_by`` (default: every other
    column in table order); a column name sorts ascending with nulls last, strings by code point
    and NaN above all numbers; a ``Column`` is used as given (for example a descending key). Spark
    plans ``row_number() = 1`` as a window group limit that keeps one row per key inside every map
    task before the shuffle, so a key holding a large share of the rows is reduced early.
    """
    keys = list(keys)
    order = list(order_by) if order_by is not None else [c for c in df.columns if c not in keys]
    spec = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*spec)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = FILL_DEFAULTS) -> DataFrame:
    """Replace nulls in the given string columns by their defaults; empty strings stay."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.na.fill(present) if present else df


def drop_noise(df: DataFrame, names: Iterable[str] = NOISE_COLUMNS) -> DataFrame:
    """Drop the listed columns that are present, whatever they hold; absent names are ignored."""
    present = [c for c in names if c in df.columns]
    return df.drop(*present) if present else df


def bronze_rows(raw: DataFrame, last: str | None = None) -> DataFrame:
    """Bronze rows of raw sales lines: the 19 raw columns, de-duplicated, then defaults filled.

    With ``last`` only the keys and the columns up to this one are read, sorted and returned. Their values are the
    same: rows of a key are ordered by these columns first, and the others only decide between equal ones.
    """
    wanted = RAW_COLUMNS if last is None else RAW_COLUMNS[: RAW_COLUMNS.index(last) + 1]
    base = drop_noise(raw).select(*(c for c in RAW_COLUMNS if c in wanted or c in LINE_KEY))
    return fill_defaults(dedupe(base, LINE_KEY))


def dedupe_audit(df: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row: rows read, distinct keys kept, and duplicates removed (all 0 for empty input)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).cast("bigint").alias("rows_kept"),
    ).select("rows_read", "rows_kept", (F.col("rows_read") - F.col("rows_kept")).alias("duplicates_removed"))


def fill_audit(survivors: DataFrame, defaults: Mapping[str, str] = FILL_DEFAULTS) -> DataFrame:
    """Per filled column: rows, rows whose value is null (would be filled), and their percentage."""
    cols = [c for c in ("Payment_Mode", "Returned_Status") if c in defaults] + [
        c for c in defaults if c not in ("Payment_Mode", "Returned_Status")
    ]
    totals = survivors.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"f{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(defaults[c]).alias("default_value"),
                     F.col(f"f{i}").alias("filled"))
            for i, c in enumerate(cols)
        ]
    )
    out = totals.select("rows", F.inline(entries))
    return out.select(
        "column_name",
        "default_value",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("filled").cast("bigint").alias("filled"),
        F.coalesce(F.try_divide(F.col("filled") * F.lit(100.0), F.col("rows")), F.lit(0.0)).alias("filled_pct"),
    )


def null_column_profile(df: DataFrame) -> DataFrame:
    """One row per column: row count, nulls, blank strings, and whether the column is all empty."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(F.col(f.name))).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"b{i}").alias("blanks"))
            for i, f in enumerate(fields)
        ]
    )
    out = totals.select(F.col("rows").cast("bigint").alias("rows"), F.inline(entries))
    return out.select(
        "column_name",
        "rows",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("blanks").cast("bigint").alias("blanks"),
        ((F.col("nulls") + F.col("blanks")) == F.col("rows")).alias("all_empty"),
    )


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with ``_``; raise when two new names collide (ignoring case)."""
    new = [c.replace(" ", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        folded = name.lower()
        if folded in seen:
            raise ValueError(f"columns {seen[folded]!r} and {old!r} would both be named {name!r}")
        seen[folded] = old
    return df.toDF(*new)


def _raw_order(columns: Sequence[str]) -> str:
    return ", ".join(f'"{c}" ASC NULLS LAST' for c in columns)


_OTHER_RAW = [c for c in RAW_COLUMNS if c not in LINE_KEY]

# Independent SQL (DuckDB) for the Bronze rows: first survivor per key, then defaults.
BRONZE_CLEAN_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in RAW_COLUMNS[:17])},
       COALESCE("Payment_Mode", 'Unknown') AS "Payment_Mode",
       COALESCE("Returned_Status", 'No') AS "Returned_Status"
FROM (
  SELECT *, row_number() OVER (PARTITION BY "Order_ID", "Product_Name" ORDER BY {_raw_order(_OTHER_RAW)}) AS rn
  FROM order_lines
) WHERE rn = 1
"""

_ALL_COLUMNS_23 = RAW_COLUMNS + ["operational_notes", "noise_field", "source_file", "ingested_at"]

# Independent SQL (DuckDB) for key de-duplication over all 23 columns, nothing filled.
DEDUPE_BY_KEY_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in _ALL_COLUMNS_23)}
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY "Order_ID", "Product_Name"
    ORDER BY {_raw_order([c for c in _ALL_COLUMNS_23 if c not in LINE_KEY])}) AS rn
  FROM order_lines
) WHERE rn = 1
"""

# Independent SQL (DuckDB) for the de-duplication audit.
DEDUPE_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT "Order_ID", "Product_Name" FROM order_lines)) AS BIGINT) AS rows_kept,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT "Order_ID", "Product_Name" FROM order_lines)) AS BIGINT)
         AS duplicates_removed
FROM order_lines
"""

# Independent SQL (DuckDB) for default filling of every raw line.
FILL_DEFAULTS_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in RAW_COLUMNS[:17])},
       COALESCE("Payment_Mode", 'Unknown') AS "Payment_Mode",
       COALESCE("Returned_Status", 'No') AS "Returned_Status",
       operational_notes, noise_field, source_file, ingested_at
FROM order_lines
"""

# Independent SQL (DuckDB) for dropping the noise columns.
DROP_NOISE_COLUMNS_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in RAW_COLUMNS)}, source_file, ingested_at FROM order_lines
"""

# Independent SQL (DuckDB) for the fill audit over Bronze survivors before defaults.
FILL_AUDIT_SQL = f"""
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "Order_ID", "Product_Name" ORDER BY {_raw_order(_OTHER_RAW)}) AS rn
    FROM order_lines) WHERE rn = 1
)
SELECT 'Payment_Mode' AS column_name, 'Unknown' AS default_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "Payment_Mode" IS NULL) AS BIGINT) AS filled,
       COALESCE(count(*) FILTER (WHERE "Payment_Mode" IS NULL) * 100.0 / NULLIF(count(*), 0), 0.0) AS filled_pct
FROM s
UNION ALL
SELECT 'Returned_Status', 'No', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE "Returned_Status" IS NULL) AS BIGINT),
       COALESCE(count(*) FILTER (WHERE "Returned_Status" IS NULL) * 100.0 / NULLIF(count(*), 0), 0.0)
FROM s
"""


def _profile_sql() -> str:
    string_cols = set(RAW_COLUMNS[:12]) | {"Payment_Mode", "Returned_Status", "operational_notes", "noise_field",
                                           "source_file"}
    parts = []
    for c in _ALL_COLUMNS_23:
        blanks = (f"count(*) FILTER (WHERE regexp_matches(\"{c}\", '^[ \\t\\r\\n]*$'))" if c in string_cols
                  else "0")
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"(count(*) FILTER (WHERE \"{c}\" IS NULL) + {blanks}) = count(*) AS all_empty FROM order_lines"
        )
    return "\nUNION ALL\n".join(parts)


# Independent SQL (DuckDB) for the per-column null and blank profile.
NULL_COLUMN_PROFILE_SQL = _profile_sql()
