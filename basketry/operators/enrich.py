"""Product-name enrichment: tokens, extracted fields, the Silver rows and their quality reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import FALLBACK_PRODUCT_TYPE, tokenize, with_product_fields
from basketry.schemas import RAW_COLUMNS


def tokenize_names(df: DataFrame, name: str = "Product_Name") -> DataFrame:
    """Each row's product name and its token array."""
    return df.select(F.col(name), tokenize(F.col(name)).alias("tokens"))


def extract_fields(df: DataFrame, name: str = "Product_Name") -> DataFrame:
    """Each row's product name with its Brand, Product_Type and Attributes."""
    return with_product_fields(df.select(name), name, "f").select(name, "f.*")


def flatten_tokens(
    df: DataFrame,
    name: str = "Product_Name",
    prefix: str = "Extracted_",
    tokenizer: Callable[[Column], Column] = tokenize,
) -> DataFrame:
    """Keep every column and append the extracted fields as top-level ``Extracted_*`` columns."""
    return with_product_fields(df, name, "_fields", tokenizer).select(
        *[F.col(c) for c in df.columns],
        F.col("_fields.Brand").alias(f"{prefix}Brand"),
        F.col("_fields.Product_Type").alias(f"{prefix}Product_Type"),
        F.col("_fields.Attributes").alias(f"{prefix}Attributes"),
    )


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Silver rows: the Bronze columns followed by the three extracted fields."""
    return flatten_tokens(bronze.select(*RAW_COLUMNS))


def fallback_rows(enriched: DataFrame) -> DataFrame:
    """Rows whose product type fell back to ``General_merchandise`` (non-empty, under two tokens)."""
    return enriched.where(F.col("Extracted_Product_Type") == F.lit(FALLBACK_PRODUCT_TYPE))


def enrichment_quality(enriched: DataFrame) -> DataFrame:
    """Rows, fallbacks and fallback percentage rounded to 2 places (0.0 on empty input)."""
    totals = enriched.agg(
        F.count(F.lit(1)).alias("total_records_tokenized"),
        F.count_if(F.col("Extracted_Product_Type") == F.lit(FALLBACK_PRODUCT_TYPE)).alias("general_merchandise_fallbacks"),
    )
    rate = F.try_divide(F.col("general_merchandise_fallbacks") * F.lit(100.0), F.col("total_records_tokenized"))
    return totals.select(
        F.col("total_records_tokenized").cast("bigint"),
        F.col("general_merchandise_fallbacks").cast("bigint"),
        F.coalesce(F.round(rate, 2), F.lit(0.0)).cast("double").alias("fallback_rate_percentage"),
    )


def fallback_product_names(enriched: DataFrame) -> DataFrame:
    """Distinct fallback names with their line count, distinct orders and token count."""
    rows = fallback_rows(enriched)
    return rows.groupBy("Product_Name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("Order_ID").cast("bigint").alias("orders"),
    ).select("Product_Name", "lines", "orders", F.size(tokenize(F.col("Product_Name"))).cast("int").alias("tokens"))


def brand_type_catalog(enriched: DataFrame) -> DataFrame:
    """Per extracted (brand, type): lines, distinct names, quantity and sales totals."""
    return enriched.groupBy("Extracted_Brand", "Extracted_Product_Type").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("Product_Name").cast("bigint").alias("product_names"),
        F.sum(F.col("Quantity").cast("bigint")).cast("bigint").alias("quantity"),
        F.sum("Sales").cast("double").alias("sales"),
    )


def product_master(lines: DataFrame) -> DataFrame:
    """One row per product: names whose tokens agree but for letter case are spellings of one product.

    Per product: its most frequent spelling and sub-category (the first by code point on a tie), all
    spellings, its lines and distinct orders. Names without tokens are left out.
    """
    key = F.upper(F.array_join(tokenize("Product_Name"), " "))
    category = F.when(F.col("Sub_Category") != "", F.col("Sub_Category"))
    named = lines.select(key.alias("product_key"), "Product_Name", category.alias("category"), "Order_ID").where(F.col("product_key") != "")
    # Plain counts first: a product's spellings are then collected from a few rows, not from one for each order.
    sets = [("product_key", column) for column in ("Product_Name", "category", "Order_ID")]
    counted = named.groupingSets(sets, "product_key", "Product_Name", "category", "Order_ID").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.groupBy("product_key", "Product_Name", "category").agg(F.sum("n").alias("n"), F.count("Order_ID").alias("orders"))

    def most_frequent(column: str) -> Column:
        return F.min(F.when(F.col(column).isNotNull(), F.struct(-F.col("n"), F.col(column).alias("value"))))["value"]

    return counted.groupBy("product_key").agg(
        most_frequent("Product_Name").alias("product_name"),
        F.array_sort(F.collect_list("Product_Name")).alias("spellings"),
        most_frequent("category").alias("sub_category"),
        F.sum(F.when(F.col("Product_Name").isNotNull(), F.col("n"))).alias("lines"),
        F.sum("orders").alias("orders"),
    )


def preview(df: DataFrame, columns: list[str] | None = None, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of the chosen columns, optionally in a fixed order (a quick look, not a report)."""
    out = df.select(*(columns or df.columns))
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


SILVER_PREVIEW_COLUMNS = ["Product_Name", "Extracted_Brand", "Extracted_Product_Type", "Extracted_Attributes"]

_TOKEN_RE = r"(?:\p{N}+[.,])+\p{N}[\p{L}\p{M}\p{N}]*|[\p{L}\p{M}\p{N}]+|\p{S}"

# Independent SQL (DuckDB) for tokens of every raw line's product name.
TOKENIZE_TEXT_SQL = f"""
SELECT "Product_Name", regexp_extract_all("Product_Name", '{_TOKEN_RE}') AS tokens FROM order_lines
"""

_FIELDS_SQL = f"""
  CASE WHEN "Product_Name" IS NULL OR "Product_Name" = '' THEN 'UNKNOWN_BRAND'
       WHEN len(t) > 0 THEN upper(t[1]) ELSE 'GENERIC' END AS {{b}},
  CASE WHEN "Product_Name" IS NULL OR "Product_Name" = '' THEN 'Unknown_Item'
       WHEN len(t) > 1 THEN upper(substr(t[2], 1, 1)) || lower(substr(t[2], 2)) ELSE 'General_merchandise' END AS {{p}},
  CASE WHEN "Product_Name" IS NULL OR "Product_Name" = '' THEN 'Standard_Spec'
       WHEN len(t) > 2 THEN array_to_string(t[3:], '_') ELSE 'Standard' END AS {{a}}
"""

# Independent SQL (DuckDB) for the positional product fields.
EXTRACT_PRODUCT_FIELDS_SQL = f"""
SELECT "Product_Name", {_FIELDS_SQL.format(b='"Brand"', p='"Product_Type"', a='"Attributes"')}
FROM (SELECT *, regexp_extract_all("Product_Name", '{_TOKEN_RE}') AS t FROM order_lines)
"""

_FLAT = _FIELDS_SQL.format(b='"Extracted_Brand"', p='"Extracted_Product_Type"', a='"Extracted_Attributes"')
_RAW_LIST = ", ".join(f'"{c}"' for c in RAW_COLUMNS)

# Independent SQL (DuckDB) for the raw lines with flattened extracted fields.
FLATTEN_TOKENS_SQL = f"""
SELECT {_RAW_LIST}, {_FLAT}
FROM (SELECT *, regexp_extract_all("Product_Name", '{_TOKEN_RE}') AS t FROM order_lines)
"""

# Independent SQL (DuckDB) for the fallback lines among all raw lines.
FALLBACK_ROWS_SQL = f"""
SELECT * FROM ({FLATTEN_TOKENS_SQL}) WHERE "Extracted_Product_Type" = 'General_merchandise'
"""


def silver_sql() -> str:
    """Independent SQL (DuckDB) for the Silver rows: Bronze rows plus extracted fields."""
    from basketry.operators.clean import BRONZE_CLEAN_SQL

    return f"""
SELECT {_RAW_LIST}, {_FLAT}
FROM (SELECT *, regexp_extract_all("Product_Name", '{_TOKEN_RE}') AS t FROM ({BRONZE_CLEAN_SQL}))
"""


SILVER_ENRICH_SQL = silver_sql()

# Independent SQL (DuckDB) for the enrichment quality of Silver.
ENRICHMENT_QUALITY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_records_tokenized,
       CAST(count(*) FILTER (WHERE "Extracted_Product_Type" = 'General_merchandise') AS BIGINT)
         AS general_merchandise_fallbacks,
       COALESCE(round(count(*) FILTER (WHERE "Extracted_Product_Type" = 'General_merchandise') * 100.0
                      / NULLIF(count(*), 0), 2), 0.0) AS fallback_rate_percentage
FROM ({SILVER_ENRICH_SQL})
"""

# Independent SQL (DuckDB) for distinct fallback names.
FALLBACK_PRODUCT_NAMES_SQL = f"""
SELECT "Product_Name", CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT "Order_ID") AS BIGINT) AS orders,
       CAST(len(regexp_extract_all("Product_Name", '{_TOKEN_RE}')) AS INTEGER) AS tokens
FROM ({SILVER_ENRICH_SQL}) WHERE "Extracted_Product_Type" = 'General_merchandise'
GROUP BY "Product_Name"
"""

# Independent SQL (DuckDB) for the brand and type catalog.
BRAND_TYPE_CATALOG_SQL = f"""
SELECT "Extracted_Brand", "Extracted_Product_Type", CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT "Product_Name") AS BIGINT) AS product_names,
       CAST(sum(CAST("Quantity" AS BIGINT)) AS BIGINT) AS quantity, sum("Sales") AS sales
FROM ({SILVER_ENRICH_SQL}) GROUP BY 1, 2
"""

# Independent SQL (DuckDB) for the product master.
PRODUCT_MASTER_SQL = f"""
WITH named AS (
  SELECT *, upper(replace(array_to_string(regexp_extract_all("Product_Name", '{_TOKEN_RE}'), ' '), 'ß', 'SS')) AS k
  FROM ({SILVER_ENRICH_SQL})
),
names AS (SELECT k, "Product_Name" AS v, count(*) AS n FROM named GROUP BY ALL),
categories AS (SELECT k, "Sub_Category" AS v, count(*) AS n FROM named WHERE "Sub_Category" <> '' GROUP BY ALL)
SELECT k AS product_key, (SELECT v FROM names WHERE names.k = named.k ORDER BY n DESC, v LIMIT 1) AS product_name,
       list_sort(list_distinct(list("Product_Name"))) AS spellings,
       (SELECT v FROM categories WHERE categories.k = named.k ORDER BY n DESC, v LIMIT 1) AS sub_category,
       count(*) AS lines, count(DISTINCT "Order_ID") AS orders
FROM named WHERE k <> '' GROUP BY k
"""
