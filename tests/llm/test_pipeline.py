"""The corpus pipeline: every stage works on what the one before it kept."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline
from borneflow.llm.line_quality import judge_quality, train_line_field
from pyspark.sql import functions as F
from tests.llm.test_dedup import brute_classes, spaced


def test_stages_take_effect(spark, mid_dir, tmp_path):
    # Columns that the stages might use themselves don't disturb them.
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").withColumns({"_id": F.lit(1), "_node": F.lit("x"), "_sha": F.lit("y")})
    columns, left = docs.columns, {}
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    judged = judge_quality(docs, train_line_field(docs, labels)).where("kept")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, mid_dir)
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    assert {r.doc_id for r in left["quality"]} == {r.doc_id for r in judged.collect()}

    smallest = defaultdict(list)
    for r in left["quality"]:
        smallest[spaced(r.text)].append(r.doc_id)
    assert {r.doc_id for r in left["exact_dedup"]} == {min(ids) for ids in smallest.values()}
    assert {r.doc_id for r in left["near_dedup"]} == set(brute_classes(left["exact_dedup"]).values())
    kept, mixed = {r.doc_id for r in left["near_dedup"]}, Counter(r.doc_id for r in left["mixing"])
    assert set(mixed) <= kept and set(mixed.values()) == {1, 2}
    assert Counter(r.doc_id for r in left["packing"]) == mixed
