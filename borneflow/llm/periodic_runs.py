"""Periodic runs of words: stretches that repeat one phrase again and again.

The suffixes of a text are sorted and the common prefixes of neighbours
measured (an enhanced suffix array). An interval of that order holds all
suffixes that share a prefix of some depth. Two of them that lie exactly that
many words apart and go on differently are the last square of a run: a phrase
written twice. Only suffixes outside an interval's largest child look for such
a partner, which bounds the work by n log n. Moving the square to the left as
long as the words agree gives the whole run.

Many texts are sorted together. A word's code depends on its text, so suffixes
of different texts never share a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borneflow.llm.common import text_slices, whole_text
from borneflow.llm.hashing import mix, word_hashes

MIN_WORDS = 6
MIN_REPEATS = 4
# A run of that length repeats a window of this many words one period on.
WINDOW = 4

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _codes(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Word codes that differ between texts."""
    return mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))


def may_repeat(codes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Which texts hold some window of ``WINDOW`` words twice; others have no runs."""
    if len(codes) < WINDOW:
        return np.zeros(texts, dtype=bool)
    n = len(codes) - WINDOW + 1
    windows = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        windows = mix(windows + codes[k : k + n])
    order = np.argsort(windows)
    twice = windows[order[1:]] == windows[order[:-1]]
    found = np.zeros(texts, dtype=bool)
    found[owner[order[1:][twice]]] = True
    return found


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until all
    ranks differ. The last word must be unique."""
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    n, width = len(codes), 1
    while ranks[-1].max() + 1 < n:
        ahead = np.zeros(n, dtype=np.int64)
        ahead[:-width] = ranks[-1][width:]
        ranks.append(np.unique(ranks[-1] * n + ahead, return_inverse=True)[1].astype(np.int64))
        width *= 2
    return ranks


def _common_prefixes(ranks: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix with the one before it in the order."""
    a, b = order[:-1].copy(), order[1:].copy()
    total = np.zeros(len(a), dtype=np.int64)
    for k in range(len(ranks) - 2, -1, -1):
        step = (ranks[k][a] == ranks[k][b]).astype(np.int64) << k
        total, a, b = total + step, a + step, b + step
    return total


def _small_children(prefixes: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """For every interval of at least ``MIN_REPEATS`` suffixes, its children
    but the largest: first and last suffix of the child and of the interval,
    and the interval's depth."""
    open_: list[tuple[int, int, list[int]]] = []
    for k, depth in enumerate([*prefixes.tolist(), 0], start=1):
        left = k - 1
        while open_ and open_[-1][0] > depth:
            at, left, starts = open_.pop()
            if k - left < MIN_REPEATS:
                continue
            ends = [s - 1 for s in starts[1:]] + [k - 1]
            largest = max(range(len(starts)), key=lambda c, s=starts, e=ends: e[c] - s[c])
            for c, (first, last) in enumerate(zip(starts, ends, strict=True)):
                if c != largest:
                    yield first, last, left, k - 1, at
        if depth:
            if open_ and open_[-1][0] == depth:
                open_[-1][2].append(k)
            else:
                open_.append((depth, left, [left, k]))


def _last_squares(order: np.ndarray, rank: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """(start, period) of every square that the next word doesn't continue."""
    children = np.array(list(_small_children(prefixes)), dtype=np.int64).reshape(-1, 5)
    found = [np.zeros((0, 2), dtype=np.int64)]
    sizes = children[:, 1] - children[:, 0] + 1
    # All suffixes of about a million at a time look for their partners.
    for part in np.split(np.arange(len(children)), np.flatnonzero(np.diff(np.cumsum(sizes) >> 20)) + 1):
        size = sizes[part]
        first, last, left, right, depth = np.repeat(children[part], size, axis=0).T
        at = order[first + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)]
        for partner, start in ((at + depth, at), (at - depth, at - depth)):
            there = rank[np.clip(partner, 0, len(rank) - 1)]
            inside = (partner >= 0) & (partner < len(rank)) & (there >= left) & (there <= right)
            inside &= (there < first) | (there > last)
            found.append(np.stack([start[inside], depth[inside]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def word_runs(codes: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run, by start and period. The last
    word of ``codes`` must be unique, and so must one after every text."""
    ranks = suffix_ranks(codes)
    order = np.argsort(ranks[-1])
    start, period = _last_squares(order, ranks[-1], _common_prefixes(ranks, order)).T
    end = start + 2 * period
    for k in range(len(ranks) - 1, -1, -1):
        before = start - (1 << k)
        same = (before >= 0) & (ranks[k][np.maximum(before, 0)] == ranks[k][np.maximum(before + period, 0)])
        start = np.where(same, before, start)
    runs = np.stack([start, end - start, period], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * period)]
    runs = runs[np.lexsort(runs.T[::-1])]
    # Multiples of a period cover the same stretch; the smallest counts.
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[bytes]) -> list[np.ndarray]:
    """The runs of each text; see ``word_runs``."""
    hashes, sizes = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    codes = _codes(hashes, owner)
    chosen = np.flatnonzero(may_repeat(codes, owner, len(texts)))
    out = [np.zeros((0, 3), dtype=np.int64)] * len(texts)
    if not len(chosen):
        return out
    ends = np.cumsum(sizes)
    # A mark that occurs nowhere else ends every text.
    marks = mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(1 << 40))
    laid = np.concatenate([np.append(codes[ends[t] - sizes[t] : ends[t]], marks[t]) for t in chosen])
    begins = np.cumsum([0] + [sizes[t] + 1 for t in chosen])
    runs = word_runs(laid)
    cut = np.searchsorted(runs[:, 0], begins)
    for k, t in enumerate(chosen):
        out[t] = runs[cut[k] : cut[k + 1]] - [begins[k], 0, 0]
    return out


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(keep))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``runs`` (start, length
    and period in words, by start and period) and ``collapsed``, the text with
    each run cut to its first period and words joined by one space.

    A run has at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods, and no
    neighbouring word continues it. Runs may overlap. NULL and empty texts
    have no words and no runs. Repeated rows are treated one by one; an empty
    table gives no rows; other columns are ignored.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode() for t in batch["text"]]
            for part in text_slices(texts):
                rows = []
                for text, runs in zip(texts[part], runs_of_texts(texts[part]), strict=True):
                    words = text.split()
                    found = [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()]
                    rows.append((len(words), found, _collapse(words, runs) if found else b" ".join(words)))
                out = pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])
                yield out.assign(doc_id=batch["doc_id"].array[part], collapsed=[c.decode() for c in out["collapsed"]])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text")).mapInPandas(search, SCHEMA)
