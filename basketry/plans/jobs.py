"""Ready-to-run jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as Parquet (``order_lines``, ``landing_files``,
``landing_events``, ``stage_runs``, ``name_annotations``). Jobs that write tables do so below a fresh folder of the shared
work folder (``spark.checkpoint.dir``) and return the table as stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.functions.dates import parse_day, utc_date, with_parsed_date
from basketry.operators import approx, baskets as bk, clean, enrich, entities, mining, patterns, recommend, runlog
from basketry.plans import stages
from basketry.schemas import GOLD_COLUMNS, LINE_KEY, RAW_COLUMNS
from basketry.session import run_dir, shared_dir
from basketry.sources import export, landing, text_csv
from basketry.sources.tables import Inputs, Layers, read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).order_lines


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.bronze_rows(_raw(spark, data_dir))


def _bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who bought what and when: the Bronze rows without amounts, prices and states of payment."""
    return clean.bronze_rows(_raw(spark, data_dir), last="Sub_Category")


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.silver_rows(_bronze(spark, data_dir))


def _layers(spark: SparkSession, job: str) -> Layers:
    return Layers(run_dir(spark, job), log_root=f"{shared_dir(spark)}/basketry/run_log")


# ---------------------------------------------------------------------------------------------
# Cleaning


def bronze_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze table: one row per (order, product name), defaults filled, noise dropped; overwritten."""
    return stages.run_bronze(_raw(spark, data_dir), _layers(spark, "bronze_clean")).table


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines reduced to one per (order, product name), all 23 columns, nothing filled."""
    return clean.dedupe(_raw(spark, data_dir), LINE_KEY)


def dedupe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept and removed by the (order, product name) de-duplication."""
    return clean.dedupe_audit(_raw(spark, data_dir), LINE_KEY)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with missing payment mode and return status defaulted."""
    return clean.fill_defaults(_raw(spark, data_dir))


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many Bronze survivors receive each default value."""
    raw = _raw(spark, data_dir)
    survivors = clean.dedupe(clean.drop_noise(raw).select(*RAW_COLUMNS), LINE_KEY)
    return clean.fill_audit(survivors)


def drop_noise_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without the known noise columns."""
    return clean.drop_noise(_raw(spark, data_dir))


def null_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and blank strings per raw column."""
    return clean.null_column_profile(_raw(spark, data_dir))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw lines as a named table and read it back by name."""
    layers = _layers(spark, "table_scan")
    layers.write(_raw(spark, data_dir), "order_lines")
    return read_table(spark, layers.name("order_lines"))


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table in a namespace that does not exist yet, twice, and read it back."""
    layers = Layers(run_dir(spark, "table_overwrite"), namespace="landing_zone_copy")
    raw = _raw(spark, data_dir)
    layers.write(raw, "order_lines")
    return layers.write(raw, "order_lines")


# ---------------------------------------------------------------------------------------------
# Dates and arrivals


def order_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and ship dates read from their mixed formats, with the order date's format name."""
    raw = _raw(spark, data_dir).select("Order_ID", "Order_Date", "Ship_Date")
    parsed = with_parsed_date(raw, "Order_Date", "order_day", "order_date_format")
    parsed = with_parsed_date(parsed, "Ship_Date", "ship_day")
    return parsed.select("Order_ID", "Order_Date", "Ship_Date", "order_day", "ship_day", "order_date_format")


def late_arrivals(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    """Per delivered file with late lines: lines, late lines, largest lag and first ingestion time."""
    raw = with_parsed_date(_raw(spark, data_dir).select("source_file", "ingested_at", "Order_Date"),
                           "Order_Date", "order_day")
    lag = F.datediff(utc_date(F.col("ingested_at")), F.col("order_day"))
    per_file = raw.select("source_file", "ingested_at", lag.alias("lag_days")).groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("lag_days") > late_days).cast("bigint").alias("late_lines"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    return per_file.where(F.col("late_lines") > 0)


# ---------------------------------------------------------------------------------------------
# Baskets


def basket_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's sub-categories joined into one space-separated string."""
    return bk.basket_strings(_bought(spark, data_dir))


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's distinct sub-category values."""
    return bk.baskets(_bought(spark, data_dir))


def basket_items_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's distinct sub-category words (values split at single spaces)."""
    return bk.baskets(_bought(spark, data_dir), split_on=" ")


def basket_items_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's distinct sub-categories, spellings that differ in case or outer blanks as one."""
    return bk.baskets(_bought(spark, data_dir), item=bk.normalized_item(F.col("Sub_Category")))


def follow_up_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers buy on a later day than a given sub-category."""
    lines = with_parsed_date(_bought(spark, data_dir), "Order_Date", "order_day")
    return bk.follow_ups(lines, "Customer_ID", "Sub_Category", "order_day")


def basket_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basket matrix: one boolean column per sub-category item."""
    return bk.one_hot(mining.materialize(bk.baskets(_bought(spark, data_dir))))


def basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket count and baskets per item."""
    return bk.basket_profile(bk.baskets(_bought(spark, data_dir)))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per number of distinct items."""
    return bk.basket_size_distribution(bk.baskets(_bought(spark, data_dir)))


def item_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, support and lift of every co-occurring item pair."""
    return bk.item_pairs(bk.baskets(_bought(spark, data_dir)))


# ---------------------------------------------------------------------------------------------
# Mining


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-category item sets with support of at least 0.005."""
    return mining.frequent_itemsets(bk.baskets(_bought(spark, data_dir))).select("items", "freq", "support")


def frequent_itemsets_max_len(spark: SparkSession, data_dir: str, max_len: int = 3) -> DataFrame:
    """Frequent item sets of at most three items."""
    return mining.frequent_itemsets(bk.baskets(_bought(spark, data_dir)), max_len=max_len).select(
        "items", "freq", "support"
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of the frequent sets with confidence of at least 0.05, several-item consequents included."""
    itemsets = mining.frequent_itemsets(bk.baskets(_bought(spark, data_dir)))
    return mining.association_rules(itemsets).drop("baskets")


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule's eight quality measures."""
    basket_df = bk.baskets(_bought(spark, data_dir))
    rules = mining.association_rules(mining.frequent_itemsets(basket_df))
    return mining.rule_metrics(rules)


def format_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules rendered in the ten-column Gold schema."""
    return mining.mine_rules(bk.baskets(_bought(spark, data_dir)))


def gold_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold rule table over whole sub-category values; overwritten and logged."""
    return stages.run_gold(_silver(spark, data_dir), _layers(spark, "gold_rules"))


def gold_rules_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold rule table over sub-category words; overwritten and logged."""
    return stages.run_gold(_silver(spark, data_dir), _layers(spark, "gold_rules_split"), split_on=" ")


def gold_rules_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules over extracted product types instead of sub-categories; overwritten and logged."""
    return stages.run_gold(
        _silver(spark, data_dir), _layers(spark, "gold_rules_product_type"), item=stages.product_type_item(),
        table="gold_rules_product_type",
    )


def sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of purchases over two or more days that at least a twentieth of all customers follow."""
    dated = _bought(spark, data_dir).withColumn("order_day", parse_day(F.col("Order_Date")))
    return patterns.sequential_patterns(dated, "Customer_ID", "order_day", "Sub_Category")


def profitable_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item sets that earn at least half a percent of all profit when bought together."""
    return patterns.profitable_itemsets(_bronze(spark, data_dir), "Order_ID", "Sub_Category", "Profit")


def _counted_rules(spark: SparkSession, data_dir: str, split_on: str | None = None) -> tuple[DataFrame, DataFrame]:
    itemsets = mining.frequent_itemsets(bk.baskets(_bought(spark, data_dir), split_on=split_on))
    return itemsets, mining.association_rules(itemsets)


def non_redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules over sub-category words that no other rule implies; the closed itemsets behind them are stored."""
    itemsets, rules = _counted_rules(spark, data_dir, " ")
    layers = _layers(spark, "non_redundant_rules")
    closed = layers.write(patterns.closed_itemsets(itemsets).select("items", "freq"), "closed_itemsets")
    return mining.format_rules(mining.rule_metrics(patterns.non_redundant_rules(rules, itemsets, closed)))


def significant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold rules whose sides meet more often than chance explains."""
    kept = patterns.significant_rules(_counted_rules(spark, data_dir)[1])
    sides = [F.array_join(side, ", ").alias(f"{side}s") for side in ("antecedent", "consequent")]
    lift = mining.rule_metrics(kept).select("antecedent", "consequent", "lift")
    return kept.join(lift, ["antecedent", "consequent"]).select(*sides, F.col("freq").alias("baskets_both"), "lift", "log10_p")


def active_customers_by_period(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Estimated customers and orders of the 28 days up to each day, from stored daily summaries."""
    dated = _raw(spark, data_dir).withColumn("order_day", parse_day(F.col("Order_Date")))
    summaries = approx.daily_summaries(dated, "order_day", {"customers": "Customer_ID", "orders": "Order_ID"})
    stored = _layers(spark, "active_customers_by_period").write(summaries, "daily_activity")
    return approx.active_in_period(stored, "order_day", ["customers", "orders"], days)


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule count and largest lift of the Gold rules."""
    return mining.rule_summary(mining.mine_rules(bk.baskets(_bought(spark, data_dir))))


def top_rules_by_lift(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 strongest rules by lift, ranked."""
    gold = mining.mine_rules(bk.baskets(_bought(spark, data_dir)))
    order = [F.col("lift").desc(), F.col("support").desc(), F.col("antecedents").asc(), F.col("consequents").asc()]
    top = gold.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *GOLD_COLUMNS)


def rules_for_antecedent_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules indexed by every item of their antecedent."""
    basket_df = bk.baskets(_bought(spark, data_dir))
    rules = mining.association_rules(mining.frequent_itemsets(basket_df))
    measured = mining.rule_metrics(rules)
    return measured.select(
        F.explode("antecedent").alias("item"),
        F.array_join("antecedent", ", ").alias("antecedents"),
        F.array_join("consequent", ", ").alias("consequents"),
        "confidence",
        "lift",
    )


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every basket, the items its applicable rules predict that it does not hold."""
    basket_df = mining.materialize(bk.baskets(_bought(spark, data_dir)))
    rules = mining.association_rules(mining.frequent_itemsets(basket_df))
    return recommend.recommend(basket_df, rules)


def rule_recommendations_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every basket, the items it lacks in the order of the best rule that predicts each."""
    basket_df = mining.materialize(bk.baskets(_bought(spark, data_dir)))
    rules = mining.materialize(mining.association_rules(mining.frequent_itemsets(basket_df)))
    return recommend.ranked_recommendations(basket_df, rules)


def rules_on_later_orders(spark: SparkSession, data_dir: str, cut_day: str = "2024-10-01") -> DataFrame:
    """Rules mined on the orders before ``cut_day``, with their confidence and lift on the later ones."""
    lines = with_parsed_date(_bought(spark, data_dir), "Order_Date", "order_day").where(F.col("order_day").isNotNull())
    lines = lines.withColumn("later", F.col("order_day") >= F.lit(cut_day).cast("date"))
    basket_df = mining.materialize(bk.baskets(lines, group_cols=["later"]))
    rules = mining.association_rules(mining.frequent_itemsets(basket_df.where("NOT later")))
    held = recommend.rules_on_other_baskets(mining.rule_metrics(rules), basket_df.where("later"))
    sides = [F.array_join(side, ", ").alias(f"{side}s") for side in ("antecedent", "consequent")]
    return held.select(*sides, *held.columns[2:])


def rules_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules mined separately for every customer region."""
    return stages.grouped_rules(_bought(spark, data_dir), F.col("Region"), "Region")


def rules_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules mined separately for every customer segment."""
    return stages.grouped_rules(_bought(spark, data_dir), F.col("Segment"), "Segment")


def rules_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules mined separately for every order month (unreadable dates form one group)."""
    month = F.date_format(parse_day(F.col("Order_Date")), "yyyy-MM")
    return stages.grouped_rules(_bought(spark, data_dir), month, "order_month")


def raw_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch: Bronze, Silver and Gold tables with run records; rows written per stage."""
    return stages.run_pipeline(_raw(spark, data_dir), _layers(spark, "raw_to_gold_run"))


def arrivals_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every announced upload carried through Bronze and Silver to the Gold rules, which are returned."""
    inputs = Inputs(spark, data_dir)
    return stages.run_arrivals(inputs.landing_events, inputs.landing_files, _layers(spark, "arrivals_to_gold_run"))


# ---------------------------------------------------------------------------------------------
# Enrichment


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every raw line's product name."""
    return enrich.tokenize_names(_raw(spark, data_dir))


def extract_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand, product type and attributes of every raw line's product name."""
    return enrich.extract_fields(_raw(spark, data_dir))


def flatten_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns of every line with the extracted fields as top-level columns."""
    return enrich.flatten_tokens(_raw(spark, data_dir).select(*RAW_COLUMNS))


def fallback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose product type fell back to General_merchandise."""
    return enrich.fallback_rows(enrich.flatten_tokens(_raw(spark, data_dir).select(*RAW_COLUMNS)))


def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver table (Bronze plus extracted fields); overwritten and logged."""
    return stages.run_silver(_bronze(spark, data_dir), _layers(spark, "silver_enrich"))


def enrichment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fallbacks and fallback rate of Silver."""
    return enrich.enrichment_quality(_silver(spark, data_dir))


def fallback_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fallback product names with their lines and orders."""
    return enrich.fallback_product_names(_silver(spark, data_dir))


def brand_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver summarised per extracted brand and product type."""
    return enrich.brand_type_catalog(_silver(spark, data_dir))


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product, its spellings that differ in case, blanks or punctuation brought together."""
    return enrich.product_master(_bought(spark, data_dir))


def product_entity_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand, product type and attributes of every product name, by a model learned from annotated names."""
    annotations = Inputs(spark, data_dir).name_annotations
    names = _raw(spark, data_dir).select("Product_Name").union(annotations.select("product_name"))
    return entities.extract_entities(names, annotations)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five Silver rows: product name and extracted fields."""
    return enrich.preview(_silver(spark, data_dir), enrich.SILVER_PREVIEW_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Run log


def stage_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Silver and Gold once each and return the two run records they appended."""
    layers = _layers(spark, "stage_metrics_log")
    run_ids = [uuid.uuid4().hex, uuid.uuid4().hex]
    silver = stages.run_silver(_bronze(spark, data_dir), layers, run_id=run_ids[0])
    stages.run_gold(silver, layers, run_id=run_ids[1])
    return read_table(spark, layers.run_log).where(F.col("run_id").isin(run_ids))


def stage_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successful run per stage, with run and failure counts."""
    return runlog.stage_run_history(Inputs(spark, data_dir).stage_runs)


def stage_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run metrics flattened, with each metric's previous value for the same stage."""
    return runlog.stage_metric_trend(Inputs(spark, data_dir).stage_runs)


def rule_runs_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mining runs compared by their support threshold."""
    return runlog.rule_runs_by_support(Inputs(spark, data_dir).stage_runs)


# ---------------------------------------------------------------------------------------------
# Estimates


def approx_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's basket support over all orders (items of support 0.00075 or more)."""
    return approx.item_support(_bought(spark, data_dir))


def approx_basket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and customers, estimated."""
    return approx.basket_count(_raw(spark, data_dir))


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and high percentiles of basket size, estimated."""
    return approx.basket_size_quantiles(bk.baskets(_bought(spark, data_dir)))


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent item sets mined from a basket sample sized for a 0.002 support error."""
    return approx.sampled_frequent_itemsets(bk.baskets(_bought(spark, data_dir)))


# ---------------------------------------------------------------------------------------------
# Landing


def landing_events_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every arrival notification: bucket, decoded key, URI and status."""
    return landing.parse_notifications(Inputs(spark, data_dir).landing_events)


def landing_handler_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrival handler's outcome per notification."""
    inputs = Inputs(spark, data_dir)
    return landing.handler_outcomes(inputs.landing_events, inputs.landing_files)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 validity and a 100-character preview of every landed file."""
    return landing.audit_files(Inputs(spark, data_dir).landing_files)


def landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files never announced and announced objects that never landed."""
    inputs = Inputs(spark, data_dir)
    return landing.reconcile(inputs.landing_events, inputs.landing_files)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """File contents delivered more than once."""
    return landing.duplicate_contents(Inputs(spark, data_dir).landing_files)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed CSV file parsed under the 19-column sales schema."""
    return text_csv.scan_files(Inputs(spark, data_dir).landing_files)


def csv_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records and files checked; valid rows and the quarantine written to their tables."""
    layers = _layers(spark, "csv_validate_quarantine")
    checked = text_csv.validate_files(Inputs(spark, data_dir).landing_files).persist()
    valid = checked.where(F.col("reason").isNull() & F.col("record_number").isNotNull())
    layers.write(valid.select("row.*", "source_path"), "raw_sales")
    layers.write(checked.where(F.col("reason").isNotNull()).drop("row"), "quarantine")
    out = checked.select("source_path", "record_number", "reason", "raw_record")
    return out


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw lines as one headered CSV file and read them back."""
    raw = _raw(spark, data_dir)
    folder = f"{run_dir(spark, 'csv_export')}/order_lines_csv"
    export.export_csv(raw, folder)
    return export.read_csv_export(spark, folder, raw.schema)


def export_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze, Silver and Gold, then export each to its own CSV folder, reporting outcomes."""
    layers = _layers(spark, "export_layers")
    raw = _raw(spark, data_dir)
    bronze = stages.run_bronze(raw, layers).table
    silver = stages.run_silver(bronze, layers)
    stages.run_gold(silver, layers)
    targets = {
        "bronze": (layers.bronze, f"{layers.root}/exports/bronze_csv"),
        "silver": (layers.silver, f"{layers.root}/exports/silver_csv"),
        "gold": (layers.gold, f"{layers.root}/exports/gold_csv"),
    }
    return export.export_layers(spark, targets)


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivery into Bronze, latest delivery of each line winning."""
    from basketry.plans.upsert import BronzeMerge

    merge = BronzeMerge(spark, _layers(spark, "bronze_upsert"))
    return merge.apply(_raw(spark, data_dir))


_ORDER_DATE_FORMS = """
  CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_STRPTIME({c}, '%Y-%m-%d')
       WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN TRY_STRPTIME(substr({c}, 1, 10), '%Y-%m-%d')
       WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN TRY_STRPTIME({c}, '%d/%m/%Y')
       WHEN regexp_full_match({c}, '[0-9]{{1,2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}')
         THEN TRY_STRPTIME({c}, '%d-%b-%Y') END
"""

# Independent SQL (DuckDB) for the mixed-format date reading.
ORDER_DATE_PARSE_SQL = f"""
SELECT "Order_ID", "Order_Date", "Ship_Date",
       CAST({_ORDER_DATE_FORMS.format(c='"Order_Date"')} AS DATE) AS order_day,
       CAST({_ORDER_DATE_FORMS.format(c='"Ship_Date"')} AS DATE) AS ship_day,
       CASE WHEN "Order_Date" IS NULL THEN NULL
            WHEN {_ORDER_DATE_FORMS.format(c='"Order_Date"')} IS NULL THEN 'invalid'
            WHEN regexp_full_match("Order_Date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'iso'
            WHEN regexp_full_match("Order_Date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN 'iso_time'
            WHEN regexp_full_match("Order_Date", '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN 'dmy_slash'
            ELSE 'dmy_mon' END AS order_date_format
FROM order_lines
"""

# Independent SQL (DuckDB) for files with late lines.
LATE_ARRIVALS_SQL = f"""
WITH l AS (
  SELECT source_file, ingested_at,
         date_diff('day', CAST({_ORDER_DATE_FORMS.format(c='"Order_Date"')} AS DATE),
                   CAST(timezone('UTC', ingested_at) AS DATE)) AS lag_days
  FROM order_lines
)
SELECT source_file, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE lag_days > 7) AS BIGINT) AS late_lines,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, min(ingested_at) AS first_ingested_at
FROM l GROUP BY source_file HAVING count(*) FILTER (WHERE lag_days > 7) > 0
"""
