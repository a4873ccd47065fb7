"""From raw documents to packed training sequences.

Documents that fail the quality rules, or come from hosts that nearly always do, go first; then those that the quality
classifier finds bad. One document of each group of similar ones stays. What is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.llm import host_rules, jaccard_join, line_quality, packing
from dimforge.llm.storage import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return host_rules.keep_good_documents(docs)


def apply_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The model learns from the labels in ``folder`` that belong to documents still here."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return line_quality.keep_good_documents(docs, line_quality.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jaccard_join.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_classifier),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it wrote to the session's shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
