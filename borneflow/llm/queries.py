"""Corpus jobs over a folder of tables: each reads its table whole, applies
one operator with production settings and returns digest columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borneflow.llm.exact_dedup import exact_duplicates
from borneflow.llm.license_scan import scan_licenses
from borneflow.llm.line_quality import judge_quality, train_line_field
from borneflow.llm.near_dedup import near_duplicates
from borneflow.llm.packing import pack_documents
from borneflow.llm.page_text import extract_text, learn_costs
from borneflow.llm.personal_data import find_personal_data, train_trees
from borneflow.llm.phrase_mining import mine_phrases
from borneflow.llm.repeated_text import remove_repeated_text
from borneflow.llm.secret_scan import scan_secrets
from borneflow.llm.source_mix import mix_sources
from borneflow.llm.url_rules import judge_urls


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url, its aliases included."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[_of_kind("known", k) for k in ("assign", "access", "hex")],
        F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without repeated passages."""
    left = remove_repeated_text(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or contains."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, train_trees(docs))
    return found.select(
        "doc_id",
        *[_of_kind("known", k) for k in ("email", "ip", "card", "phone")],
        F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and slot of every document."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, train_line_field(docs, read_table(spark, data_dir, "labels")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, learn_costs(pages))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
