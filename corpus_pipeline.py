"""From raw documents to packed training batches.

Each stage reads what the stage before it wrote: quality rules, exact
deduplication, near-duplicate removal, mixing of sources, packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from borneflow.llm.exact_dedup import drop_exact_duplicates
from borneflow.llm.line_quality import keep_good_documents, train_line_field
from borneflow.llm.near_dedup import drop_near_duplicates
from borneflow.llm.packing import pack_documents
from borneflow.llm.queries import read_table
from borneflow.llm.source_mix import take_mix
from borneflow.session import work_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and mostly boilerplate documents."""
    field = train_line_field(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return keep_good_documents(docs, field)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return take_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a batch."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
