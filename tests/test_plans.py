"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import os

from basketry.operators import baskets as bk
from basketry.operators import clean, enrich


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_runs_without_python(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet"))
    plan = plan_text(enrich.silver_rows(clean.bronze_rows(raw)))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_baskets_read_only_needed_columns_and_no_cartesian(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet"))
    plan = plan_text(bk.item_pairs(bk.baskets(raw.select("Order_ID", "Sub_Category"))))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "Order_ID" in scan and "Sub_Category" in scan and "Product_Name" not in scan


def test_dedupe_limits_rows_before_the_shuffle(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet"))
    plan = plan_text(clean.bronze_rows(raw))
    exchange_at = plan.find("Exchange hashpartitioning")
    partial_at = plan.find("WindowGroupLimit", exchange_at)
    assert exchange_at >= 0 and partial_at > exchange_at and "Partial" in plan[partial_at:]
