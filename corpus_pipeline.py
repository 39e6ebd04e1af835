"""The corpus pipeline: filter, remove near copies and benchmark items, mask personal data, mix.

Each stage takes the documents that its predecessor kept and returns the same
columns; the last one adds each document's place in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitmeter.llm import decontamination, mixing, near_copies, personal_data, quality_rules
from hitmeter.llm.tables import read_corpus, saved


def quality_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.passing(docs)


def near_copy_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_copies.first_of_each_group(docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return decontamination.without_benchmark(docs, read_corpus(spark, tables_dir, "benchmark"))


def personal_data_masking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data masked."""
    return personal_data.without_personal_data(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their place in the mix of sources."""
    return mixing.mixed(docs)


STAGES = [
    ("quality rules", quality_filter),
    ("near copies", near_copy_removal),
    ("benchmark decontamination", benchmark_removal),
    ("personal data", personal_data_masking),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each stage's result is kept as a table."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
