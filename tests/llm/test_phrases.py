"""Phrases against counting every window of words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from borneflow.llm import phrase_mining
from borneflow.llm.phrase_mining import _score, mine_phrases
from tests.llm.conftest import as_docs

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_phrases(rows, min_count=10, absorb=50, top=2000):
    counts = defaultdict(Counter)
    for r in rows:
        for piece in re.split("[.,;:!?\n-\r]", (r.text or "").translate(SMALL)):
            words = re.findall("[^ \t]+", piece)
            counts[r.lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words)) for k in (1, 2, 3) if i + k <= len(words))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        within = Counter()
        for p, a in f.items():
            if len(p) == 3 and a >= min_count:
                for q in (p[:2], p[1:]):
                    within[q] = max(within[q], a)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and 100 * within[p] < absorb * a:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def mined(docs, **options):
    return sorted(tuple(r) for r in mine_phrases(docs, **options).collect())


def test_phrases_match_brute_force(documents, monkeypatch):
    rows = documents.collect()
    expected = brute_phrases(rows)
    assert len(expected) > 1000
    assert mined(documents) == expected
    # Frequent words and pairs are split over groups, and parts ranked alone first.
    monkeypatch.setattr(phrase_mining, "GROUP_SUFFIXES", 300)
    monkeypatch.setattr(phrase_mining, "RANK_ROWS", 500)
    assert mined(documents, top=100) == brute_phrases(rows, top=100)


def test_phrases_of_odd_texts(spark, odd_docs, no_docs, monkeypatch):
    draw = np.random.default_rng(4)
    words = ["a", "B", "b", "É", "é", "a\0b", "a\x01", "\x1f", "x.y", "!", "\r\n", "\t", "", " ", "c"]
    texts = [" ".join(draw.choice(words, int(draw.integers(0, 60)))) for _ in range(60)]
    docs = as_docs(spark, [*texts, None, "", "a a a a"]).withColumn("lang", F.expr("if(doc_id % 3 = 0, null, if(doc_id % 3 = 1, 'en', 'und'))"))
    for size in (500_000, 40):
        monkeypatch.setattr(phrase_mining, "GROUP_SUFFIXES", size)
        assert mined(docs, min_count=2) == brute_phrases(docs.collect(), 2)
    assert mined(odd_docs, min_count=1, top=50) == brute_phrases(odd_docs.collect(), 1, top=50)
    assert mined(no_docs) == []


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**14 + 7, 10**14 + 7, 10**14 + 7), (3 * 10**13, 10**14, 9 * 10**13 + 1), (10, 10**14, 10), (1, 3, 1)]
    found = spark.createDataFrame(rows, "a long, l long, r long").select(_score("a", "l", "r").alias("s"))
    assert [r.s for r in found.collect()] == [10**6 * a * a // (l * r) for a, l, r in rows]


def test_texts_are_unpacked_in_small_pieces():
    rows = 2 * phrase_mining.PIECE_ROWS + 1
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "fr", "en"] * rows, "text": [f"é {i}" for i in range(3 * rows)]})
    held = list(phrase_mining._by_language(iter([batch])))
    assert max(len(texts) for _, texts in held) <= phrase_mining.PIECE_ROWS
    assert sorted(t for _, texts in held for t in texts) == sorted(f"é {i}".encode() for i in range(3 * rows))
