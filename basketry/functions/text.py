"""Product-name tokenizing and positional field extraction as native Spark column expressions.

Nothing here runs Python per row: every function returns a ``Column`` that Spark evaluates inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default token pattern: a number with inner separators plus any trailing letters ("1.5L",
# "1,299"), else a run of letters, marks and digits, else one symbol character ("+", "&", "₹").
# White space and punctuation are separators and never tokens.
TOKEN_PATTERN = r"(?:\p{N}+[.,])+\p{N}[\p{L}\p{M}\p{N}]*|[\p{L}\p{M}\p{N}]+|\p{S}"

# Field values used when a name is missing or too short, as the enrichment stage defines them.
MISSING_NAME_FIELDS = ("UNKNOWN_BRAND", "Unknown_Item", "Standard_Spec")
NO_TOKEN_BRAND = "GENERIC"
FALLBACK_PRODUCT_TYPE = "General_merchandise"
FALLBACK_ATTRIBUTES = "Standard"


def tokenize(name: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Tokens of ``name``: successive non-overlapping matches of ``pattern``; null stays null."""
    name = F.col(name) if isinstance(name, str) else name
    return F.regexp_extract_all(name, F.lit(pattern), 0)


def capitalize(word: Column) -> Column:
    """First character upper-cased, the rest lower-cased (full Unicode case mapping)."""
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substring(word, 2, 1 << 30)))


def product_fields(
    name: Column | str,
    tokenizer: Callable[[Column], Column] = tokenize,
    tokens: Column | None = None,
) -> Column:
    """Brand, product type and attributes of a product name, as a struct of three strings.

    Token 0 upper-cased is the brand, token 1 capitalized is the type, the remaining tokens
    joined by ``_`` are the attributes. A null or empty name gets the ``UNKNOWN_*`` values; a name
    with too few tokens gets ``GENERIC`` / ``General_merchandise`` / ``Standard`` for the missing
    positions. ``tokenizer`` maps a name column to an array-of-strings column; pass a vectorized
    UDF there to plug in another tokenizer. The token array is referenced several times, so callers
    that project many rows should compute it once in its own column and pass it as ``tokens``
    (``with_product_fields`` does this).
    """
    name = F.col(name) if isinstance(name, str) else name
    tokens = tokenizer(name) if tokens is None else tokens
    n = F.size(tokens)
    missing = name.isNull() | (name == F.lit(""))
    brand = F.when(n > 0, F.upper(F.get(tokens, 0))).otherwise(F.lit(NO_TOKEN_BRAND))
    ptype = F.when(n > 1, capitalize(F.get(tokens, 1))).otherwise(F.lit(FALLBACK_PRODUCT_TYPE))
    attrs = F.when(
        n > 2, F.replace(F.array_join(F.slice(tokens, 3, F.greatest(n - 2, F.lit(1))), "_"), F.lit(" "), F.lit("_"))
    ).otherwise(F.lit(FALLBACK_ATTRIBUTES))
    return F.struct(
        F.when(missing, F.lit(MISSING_NAME_FIELDS[0])).otherwise(brand).alias("Brand"),
        F.when(missing, F.lit(MISSING_NAME_FIELDS[1])).otherwise(ptype).alias("Product_Type"),
        F.when(missing, F.lit(MISSING_NAME_FIELDS[2])).otherwise(attrs).alias("Attributes"),
    )


def with_product_fields(df, name: str = "Product_Name", alias: str = "_fields",
                        tokenizer: Callable[[Column], Column] = tokenize):
    """Add the product-field struct as column ``alias``, tokenizing each name exactly once.

    The tokens get their own projection first; Spark does not merge a projection into the next one
    when that would repeat an expensive expression, so the regular expression runs once per row.
    """
    tokenized = df.withColumn("_tokens", tokenizer(F.col(name)))
    return tokenized.withColumn(alias, product_fields(F.col(name), tokens=F.col("_tokens"))).drop("_tokens")


def is_blank(value: Column) -> Column:
    """True for an empty string or one made only of spaces, tabs and line breaks."""
    return value.rlike(r"^[ \t\r\n]*$")
