"""Exact and near deduplication and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from borneflow.llm import near_dedup, repeated_text
from borneflow.llm.bag_minhash import signatures
from borneflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from borneflow.llm.near_dedup import drop_near_duplicates, near_duplicates
from borneflow.llm.repeated_text import remove_repeated_text
from tests.llm.conftest import as_docs, prose


def spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates_match_grouping_by_text(documents):
    rows = documents.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[spaced(r.text)].append(r.doc_id)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_duplicates(documents).collect()} == expected


def test_exact_duplicates_of_odd_rows(odd_docs, no_docs):
    found = exact_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    kept = sorted((r.doc_id is None, r.doc_id or 0, r.group_size) for r in found if r.kept)
    # NULL and empty texts are one text; white space becomes one space.
    assert kept == [(False, 0, 3), (False, 2, 1), (False, 3, 2), (False, 5, 1), (False, 6, 1), (False, 7, 2), (False, 10, 1), (True, 0, 1)]
    left = drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == len(kept)
    assert exact_duplicates(no_docs).count() == drop_exact_duplicates(no_docs).count() == 0


def test_signatures_estimate_weighted_jaccard():
    draw = np.random.default_rng(5)
    errors = []
    for _ in range(200):
        one = draw.integers(0, 2**63, 120).astype(np.uint64)
        one = np.concatenate([one, one[:40], one[:40], one[:9]])
        other = one.copy()
        n = int(draw.integers(1, 90))
        other[draw.choice(len(one), n, replace=False)] = draw.integers(0, 2**63, n).astype(np.uint64)
        a, b = Counter(one.tolist()), Counter(other.tolist())
        true = (a & b).total() / (a | b).total()
        s = signatures(np.concatenate([one, other]), np.array([len(one), len(other)]), 256)
        errors.append((s[0] == s[1]).mean() - true)
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.04


def shingles(text):
    words = (text or "").encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_classes(rows):
    """Connected components over all pairs with similarity 0.8 or more."""
    bags = {r.doc_id: shingles(r.text) for r in rows}
    holders = defaultdict(set)
    for i, bag in bags.items():
        for s in bag:
            holders[s].add(i)
    pairs = {p for ids in holders.values() for p in combinations(sorted(ids), 2)}
    parent = {i: i for i in bags}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in sorted(pairs):
        if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: root(i) for i in bags}


def test_near_duplicates_match_all_pairs(documents):
    rows = documents.select("doc_id", "text").collect()
    found = {r.doc_id: r.class_id for r in near_duplicates(documents).collect()}
    assert found == brute_classes(rows)


def test_near_duplicates_in_one_large_group(spark, monkeypatch):
    # Copies with random edits of one text: many pairs are linked only through others.
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    draw = np.random.default_rng(3)
    base = prose(9, 100).split()
    texts = []
    for i in range(60):
        words = list(base)
        for at in draw.choice(100, int(draw.integers(0, 5)), replace=False):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    docs = as_docs(spark, texts + [prose(k, 50) for k in range(20, 40)])
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert found == brute_classes(docs.collect())


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    sizes = Counter((r.doc_id, r.class_id, r.class_size, r.kept) for r in found)
    assert sizes[(5, 5, 2, True)] == 1 and sizes[(6, 5, 2, False)] == 1
    assert sizes[(3, 3, 2, True)] == 2
    assert sizes[(0, 0, 1, True)] == sizes[(1, 1, 1, True)] == sizes[(2, 2, 1, True)] == 1
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == odd_docs.count() - 1
    assert near_duplicates(no_docs).count() == 0


def brute_kept(texts, length=200):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone, upto, spans = bytearray(len(r)), -1, 0
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                spans += i > upto
                gone[max(i, upto) : i + length] = b"\1" * (i + length - max(i, upto))
                upto = i + length
        out.append((len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone, strict=True) if not g)))
    return out


def removed(docs):
    found = remove_repeated_text(docs).collect()
    return sorted(((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found))


def test_repeated_passages_match_brute_force(documents):
    texts = [r.text for r in documents.select("text").collect()]
    assert removed(documents) == sorted(brute_kept(texts))


def odd_passages():
    """Periodic texts, texts with zero bytes, repeats of exactly the length
    and one byte less, and a repeat within one text."""
    p = [prose(k, 60)[:199] for k in range(50, 56)]
    return [
        "a" * 450,
        "ab" * 300 + "c",
        "x" + "ab" * 150,
        "\0" * 230 + p[0],
        "q" + "\0" * 260,
        p[1] + "!" + p[2],
        p[3] + p[1] + "!",
        p[4] + p[1] + "?" + p[1],
        p[5] + "?!" + p[5] + "?!" + "é" * 120,
        "é" * 110,
        p[2],
        None,
        "",
    ]


def test_repeated_passages_of_odd_texts(spark, odd_docs, no_docs, monkeypatch):
    docs = as_docs(spark, odd_passages())
    expected = sorted(brute_kept(odd_passages()))
    assert removed(docs) == expected
    # The same when anchors are too frequent to compare in one task.
    monkeypatch.setattr(repeated_text, "HOT_ROWS", 1)
    assert removed(docs) == expected
    assert removed(odd_docs) == sorted(brute_kept([r.text for r in odd_docs.collect()]))
    assert removed(no_docs) == []


def test_texts_longer_than_a_buffer(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUFFER", 300)
    texts = [prose(70, 400), prose(71, 30) + prose(70, 400)[500:1500] + prose(72, 30), "ab" * 700]
    found = [np.concatenate(x) for x in zip(*repeated_text.anchors([t.encode() for t in texts]), strict=True)]
    windows = sum(found[2] - found[1] + 1)
    assert windows == sum(len(t) - 199 for t in texts)
