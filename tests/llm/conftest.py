"""Small document tables for the corpus operators. All texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, key int, size string, hash int, passes int, _id int, _node string, _sha string"


def prose(seed: int, words: int) -> str:
    """Words that no two seeds are likely to share five in a row of."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(words))


def as_docs(spark, texts, ids=None, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    sources = ["web"] * len(texts) if sources is None else sources
    rows = [(i, t, None, s, None, "x", 1, None, 2, 3, 4, "y", "z") for i, t, s in zip(ids, texts, sources, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs, empty and long texts, repeated rows, repeated and missing ids."""
    long = prose(1, 30_000)
    texts = [None, "", " \n\t ", "one", "one", long, long + " end", prose(2, 80), prose(2, 80), prose(3, 60), "é😀 " * 60, None]
    ids = [0, 1, 2, 3, 3, 5, 6, 7, 7, None, 10, None]
    return as_docs(spark, texts, ids, ["b", None, "a", "a", "a", "a", "b", None, None, "c", "b", "a"])


@pytest.fixture(scope="session")
def no_docs(spark):
    return as_docs(spark, [])


@pytest.fixture(scope="session")
def documents(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/documents.parquet")
