"""Fixed schemas of the raw sales feed, the Gold rules table and the stage run log."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 raw sales columns, in feed order. Files bind to them by position.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("Order_ID", T.StringType()),
    ("Order_Date", T.StringType()),
    ("Ship_Date", T.StringType()),
    ("Customer_ID", T.StringType()),
    ("Customer_Name", T.StringType()),
    ("Segment", T.StringType()),
    ("City", T.StringType()),
    ("State", T.StringType()),
    ("Region", T.StringType()),
    ("Category", T.StringType()),
    ("Sub_Category", T.StringType()),
    ("Product_Name", T.StringType()),
    ("List_Price", T.DoubleType()),
    ("Discount", T.DoubleType()),
    ("Quantity", T.IntegerType()),
    ("Sales", T.DoubleType()),
    ("Profit", T.DoubleType()),
    ("Payment_Mode", T.StringType()),
    ("Returned_Status", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS: list[str] = [n for n, _ in RAW_FIELDS]

# The business key of a sales line.
LINE_KEY: list[str] = ["Order_ID", "Product_Name"]

# Columns that carry no analytical signal and are dropped during cleaning when present.
NOISE_COLUMNS: list[str] = ["unnamed", "operational_notes", "noise_field"]

# Defaults given to missing categorical values during cleaning.
FILL_DEFAULTS: dict[str, str] = {"Returned_Status": "No", "Payment_Mode": "Unknown"}

# Columns added to Bronze by product-name enrichment.
EXTRACTED_COLUMNS: list[str] = ["Extracted_Brand", "Extracted_Product_Type", "Extracted_Attributes"]

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("antecedents", T.StringType(), True),
        T.StructField("consequents", T.StringType(), True),
        T.StructField("antecedent_support", T.DoubleType(), True),
        T.StructField("consequent_support", T.DoubleType(), True),
        T.StructField("support", T.DoubleType(), True),
        T.StructField("confidence", T.DoubleType(), True),
        T.StructField("lift", T.DoubleType(), True),
        T.StructField("leverage", T.DoubleType(), True),
        T.StructField("conviction", T.DoubleType(), True),
        T.StructField("zhangs_metric", T.DoubleType(), True),
    ]
)
GOLD_COLUMNS: list[str] = GOLD_SCHEMA.fieldNames()
RULE_MEASURES: list[str] = GOLD_COLUMNS[2:]

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("run_name", T.StringType(), False),
        T.StructField("logged_at", T.TimestampType(), False),
        T.StructField("params", T.MapType(T.StringType(), T.StringType()), False),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType()), True),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType()), False),
    ]
)
