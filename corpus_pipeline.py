"""Prepare documents for training: filter, de-duplicate, hide secrets, mix sources and pack sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.bpe import vocabulary_path
from basketry.llm.mixing import mixed_documents
from basketry.llm.packing import pack_documents
from basketry.llm.quality import keep_quality
from basketry.llm.secret_scan import hide_secrets
from basketry.llm.simhash import keep_first
from basketry.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the least id, of each group of near-duplicates."""
    return keep_first(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return hide_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources by weight takes them."""
    return mixed_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every token piece in the training sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is stored before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
