"""Quality, mixing and packing against plain Python versions."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np

from borneflow.llm.line_quality import FEATURES, LineField, judge_quality, keep_good_documents, train_line_field
from borneflow.llm.packing import optimal_bounds, pack_documents
from borneflow.llm.source_mix import mix_sources, source_targets, take_mix
from tests.llm.conftest import as_docs, prose


def plain_counts(text):
    raw = (text or "").encode()
    words = [w.decode() for w in raw.split()]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
    seen, dups = set(), 0
    for line in (text or "").split("\n"):
        if line.encode().split():
            dups += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), dups, len(repeated)


def test_quality_counts_and_verdicts(spark, documents, mid_dir, odd_docs, no_docs):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    field = train_line_field(documents, labels)
    for docs in (documents, odd_docs):
        found = judge_quality(docs, field).collect()
        got = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found), key=str)
        assert got == sorted(((r.doc_id, *plain_counts(r.text)) for r in docs.collect()), key=str)
        assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in found)
        kept = keep_good_documents(docs, field)
        assert kept.columns == docs.columns
        assert kept.count() == sum(r.kept for r in found)
    assert judge_quality(no_docs, field).count() == 0
    # Fitted without the odd ids, the field agrees with the labels of those.
    held = labels.where("doc_id % 2 = 1 and quality is not null")
    half = train_line_field(documents, labels.where("doc_id % 2 = 0"))
    judged = judge_quality(documents, half).where("not base_failed").join(held, "doc_id").collect()
    good = [r.kept for r in judged if r.quality == 1]
    poor = [r.kept for r in judged if r.quality == 0]
    assert np.mean(good) > 0.98
    assert np.mean(poor) < 0.3


def test_decoding_finds_the_best_labels():
    draw = np.random.default_rng(2)
    field = LineField(draw.normal(size=FEATURES), draw.normal(size=(2, 2)))
    docs = [draw.normal(size=(n, FEATURES)) for n in (3, 0, 1, 6, 6, 2)]
    for x, labels in zip(docs, field.decode(docs), strict=True):
        def score(y, x=x):
            return sum(s * k for s, k in zip(x @ field.emit, y, strict=True)) + sum(field.step[a, b] for a, b in itertools.pairwise(y))

        best = max(itertools.product((0, 1), repeat=len(x)), key=score)
        assert tuple(labels) == best


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, budget = {}, set(names), 1.5 * sum(sizes.values())
    while True:
        level = budget / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: 2.0 * sizes[s] for s in over}
        open_ -= over
        budget -= sum(2 * sizes[s] for s in over)


def test_mix_reaches_its_targets(documents, odd_docs, no_docs):
    for docs, near in ((documents, 0.03), (odd_docs, 1.0)):
        source = {}
        sizes = defaultdict(int)
        for r in docs.collect():
            source[r.doc_id] = r.source
            sizes[r.source] += len((r.text or "").encode().split())
        found = mix_sources(docs).collect()
        assert len(found) == docs.count()
        if docs is documents:
            expected, taken = plain_targets(sizes), defaultdict(int)
            for r in found:
                s = source[r.doc_id]
                assert r.source_size == sizes[s]
                assert abs(r.target - expected[s]) < 1e-6 * max(1, expected[s])
                taken[s] += r.taken
            for s in sizes:
                largest = max(r.size for r in found if source[r.doc_id] == s)
                assert abs(taken[s] - expected[s]) <= max(near * expected[s], largest)
        assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
        assert sorted(found, key=str) == sorted(mix_sources(docs.repartition(5)).collect(), key=str)
        mixed = take_mix(docs)
        assert mixed.columns == docs.columns
        assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(r.taken for r in found)
    assert mix_sources(no_docs).count() == take_mix(no_docs).count() == 0


def test_targets_of_one_small_and_many_sources(spark):
    sizes = {None: 5, "é": 10, "a": 1000, "b": 1, "c": 1, "Z": 300, "d": 0}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    expected = plain_targets(sizes)
    assert all(abs(found[s] - expected[s]) < 1e-6 for s in sizes)


def test_bounds_waste_the_fewest_tokens():
    draw = np.random.default_rng(4)
    for buckets in (1, 2, 3, 5, 9):
        lengths = np.sort(draw.choice(100, 8, replace=False))
        counts = draw.integers(1, 50, 8)

        def waste(bounds, lengths=lengths, counts=counts):
            return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts, strict=True))

        chosen = itertools.combinations(lengths[:-1], min(buckets, 8) - 1)
        best = min(waste([*b, lengths[-1]]) for b in chosen)
        assert waste(optimal_bounds(lengths, counts, buckets)) == best


def test_bounds_are_optimal_for_many_long_documents():
    # The plain recurrence over all starts of the last bucket.
    draw = np.random.default_rng(5)
    for _ in range(30):
        lengths = np.sort(draw.choice(20_000, 60, replace=False))
        counts = draw.integers(1, 1000, 60) ** int(draw.integers(1, 3))
        docs = np.concatenate([[0], np.cumsum(counts)])
        best = np.concatenate([[0], lengths * docs[1:]]).astype(float)
        for buckets in range(1, 7):
            bounds = np.array(optimal_bounds(lengths, counts, buckets))
            assert bounds[-1] == lengths[-1] and len(bounds) <= buckets
            assert (counts * bounds[np.searchsorted(bounds, lengths)]).sum() == best[-1]
            best = np.array([0, *(min(best[i] + (docs[j] - docs[i]) * lengths[j - 1] for i in range(j)) for j in range(1, 61))])


def test_packing_fills_batches(documents, odd_docs, no_docs):
    for docs in (documents, odd_docs):
        rows = pack_documents(docs, token_budget=4096).collect()
        counts = Counter(len((r.text or "").encode().split()) for r in docs.collect())
        assert Counter(r.n_tokens for r in rows) == counts
        batches = defaultdict(list)
        for r in rows:
            assert r.n_tokens <= r.padded_to
            batches[r.bucket, r.batch].append(r)
        last = {b: max(n for x, n in batches if x == b) for b, _ in batches}
        for (bucket, batch), members in batches.items():
            room = max(4096 // max(members[0].padded_to, 1), 1)
            assert sorted(r.slot for r in members) == list(range(len(members)))
            assert len(members) == room or (batch == last[bucket] and len(members) < room)
    assert pack_documents(no_docs).count() == 0


def test_packing_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr("borneflow.llm.packing.ROWS_PER_SHARD", 7)
    docs = as_docs(spark, [prose(i, 10) for i in range(100)])
    slots = [(r.batch, r.slot) for r in pack_documents(docs, token_budget=80).collect()]
    assert sorted(slots) == [(i // 8, i % 8) for i in range(100)]


def test_one_repeated_id_gives_one_training_text(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    rows = spark.range(100_000).selectExpr("1L as doc_id", "concat('a line with words ', id % 7) as text")
    docs = rows.unionByName(as_docs(spark, ["### $$$ %%%"], [2]).select("doc_id", "text"))
    one = train_line_field(docs.dropDuplicates(["doc_id", "text"]), labels)
    assert np.array_equal(train_line_field(docs, labels).emit, one.emit)
