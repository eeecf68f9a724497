"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import numpy as np

from borneflow.llm.common import text_slices
from borneflow.llm.periodic_runs import find_runs
from tests.llm.conftest import as_docs, prose


def brute_runs(words):
    codes = np.unique(np.array(words, dtype=object), return_inverse=True)[1] if words else np.zeros(0)
    spans = {}
    for period in range(1, len(words) // 4 + 1):
        same = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        for start, end in edges.reshape(-1, 2).tolist():
            length = end - start + period
            if length >= max(6, 4 * period):
                spans.setdefault((start, length), period)
    return sorted((start, length, period) for (start, length), period in spans.items())


def brute_collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(docs):
    found = find_runs(docs).collect()
    texts = [(r.doc_id, (r.text or "")) for r in docs.collect()]
    assert len(found) == len(texts)
    expected = []
    for doc_id, text in texts:
        words = [w.decode() for w in text.encode().split()]
        runs = brute_runs(words)
        expected.append((doc_id, len(words), runs, brute_collapsed(words, runs)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=str) == sorted(expected, key=str)
    return sum(len(r.runs) for r in found)


def test_runs_match_brute_force(spark, documents):
    draw = np.random.default_rng(8)
    texts = []
    for _ in range(400):
        # Few different words make many runs that overlap and touch.
        words = draw.choice(list("ab" if draw.random() < 0.5 else "abc"), int(draw.integers(0, 90))).tolist()
        if draw.random() < 0.6 and words:
            at, period = int(draw.integers(0, len(words))), int(draw.integers(1, 9))
            words[at:at] = (words[at : at + period] * 12)[: int(draw.integers(4, 60))]
        texts.append(" ".join(words))
    assert check(as_docs(spark, texts)) > 400
    check(documents.where("length(text) < 3000"))


def test_runs_of_odd_texts(spark, odd_docs, no_docs):
    assert check(odd_docs) > 0
    texts = ["a " * 5, "a " * 6, "a\n" * 3000, "x " + "a b " * 2000 + "a c", "a b c " * 3, (prose(1, 50) + " ") * 4, "a b c d " * 3 + "a b c"]
    assert check(as_docs(spark, texts + texts)) == 8
    assert find_runs(no_docs).count() == 0


def test_text_slices_cover_all_texts():
    texts = ["a" * n for n in (3, 4, 20, 0, 0, 9, 2)]
    parts = list(text_slices(texts, 10))
    assert [t for p in parts for t in texts[p]] == texts
    assert [sum(map(len, texts[p])) for p in parts] == [7, 20, 9, 2]
