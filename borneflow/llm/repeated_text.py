"""Removal of passages that occur more than once, by interval expansion on a
Burrows-Wheeler transform.

A passage counts when ``LENGTH`` bytes of it start at two places of the
corpus. Each window of that length has an anchor: its byte string of
``ANCHOR`` bytes with the smallest hash. Equal windows have equal anchors at
equal distance, so only text around anchors that occur twice is compared, and
tasks share the work by anchor.

A task orders the text from each anchor on. Then it extends all of it
backwards, one byte at a time: rows that were neighbours and are preceded by
the same byte stay in one interval, and their common prefix grows by one. An
interval that can no longer reach ``LENGTH`` is closed; rows whose common
prefix has reached it are repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borneflow.llm.common import small_arrays, stored, text_slices, whole_text
from borneflow.llm.hashing import window_hashes

LENGTH = 200
ANCHOR = 32
REACH = LENGTH - ANCHOR
# Texts are laid end to end in buffers of this size; longer ones are cut with overlap.
BUFFER = 1 << 18
POSITION_BITS = np.uint64(22)
# Occurrences of anchors that one task compares, and of one anchor.
TASK_ROWS = 20_000
HOT_ROWS = 40_000

SPANS = "key long, check long, start int, end int"


def _buffers(texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Buffers with their parts (text, offset in the text, length). Every
    window of ``LENGTH`` bytes lies in exactly one part."""
    held, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for offset in range(0, len(text) - LENGTH + 1, BUFFER):
            piece = text[offset : offset + BUFFER + LENGTH - 1]
            if size + len(piece) > 2 * BUFFER:
                yield np.frombuffer(b"".join(held), dtype=np.uint8), parts
                held, parts, size = [], [], 0
            held.append(piece)
            parts.append((i, offset, len(piece)))
            size += len(piece)
    if held:
        yield np.frombuffer(b"".join(held), dtype=np.uint8), parts


def anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows that share an anchor, buffer by buffer: text, first and
    last window start, anchor start, anchor hash."""
    for raw, parts in _buffers(texts):
        hashes = window_hashes(raw, ANCHOR)
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        least = (hashes >> POSITION_BITS << POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= REACH + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = REACH + 1 - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        at = (least & np.uint64((1 << int(POSITION_BITS)) - 1)).astype(np.int64)
        begins = np.cumsum([0] + [n for _, _, n in parts])
        new = np.ones(len(at), dtype=bool)
        new[1:] = at[1:] != at[:-1]
        new[begins[:-1]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        part = np.searchsorted(begins, first, side="right") - 1
        last = np.minimum(last, begins[part + 1] - LENGTH)
        inside = first <= last
        first, last, part = first[inside], last[inside], part[inside]
        text, offset = (np.array([p[k] for p in parts])[part] for k in (0, 1))
        shift = offset - begins[part]
        yield text, first + shift, last + shift, at[first] + shift, hashes[at[first]].view(np.int64)


def repeated_windows(spans: list[bytes], before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in two of the spans at the same distance from their
    anchors, as (span, distance). ``before`` is the distance from the start of
    each span to its anchor; a window starts at or before the anchor."""
    sizes = np.array([len(s) for s in spans])
    ahead = sizes - before
    text = np.frombuffer(b"".join(spans), dtype=np.uint8)
    anchor = np.cumsum(sizes) - sizes + before
    right = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(LENGTH, dtype=np.uint8)), LENGTH)[anchor]
    right[np.arange(LENGTH) >= ahead[:, None]] = 0
    # Of equal rows the shorter ones come first, so that they don't part longer ones.
    order = np.argsort(ahead, kind="stable")
    order = order[np.argsort(np.ascontiguousarray(right[order]).view(f"S{LENGTH}").ravel(), kind="stable")]
    differs = right[order[1:]] != right[order[:-1]]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)
    common = np.concatenate([[0], np.minimum(common, np.minimum(ahead[order[1:]], ahead[order[:-1]]))])

    rows, distances = [], []
    for distance in range(REACH + 1):
        # common[i] is the common prefix of row i and the row before it.
        same = common >= LENGTH
        repeated = same | np.append(same[1:], False)
        rows.append(order[repeated])
        distances.append(np.full(repeated.sum(), distance))
        # An interval holds rows that can still reach the length.
        interval = np.cumsum(common < ANCHOR + distance)
        alone = np.append(common[1:] < ANCHOR + distance, True) & (common < ANCHOR + distance)
        open_rows = np.flatnonzero(~alone & (before[order] > distance))
        if len(open_rows) < 2:
            break
        previous = text[anchor[order[open_rows]] - distance - 1]
        key = interval[open_rows] * 256 + previous
        moved = np.argsort(key, kind="stable")
        at, key = open_rows[moved], key[moved]
        together = np.flatnonzero(key[1:] == key[:-1]) + 1
        grown = np.zeros(len(at), dtype=common.dtype)
        if len(together):
            # The least common prefix between neighbours of equal previous byte, over the rows between them.
            ends = np.stack([at[together - 1] + 1, at[together] + 1], axis=1).ravel()
            grown[together] = np.minimum.reduceat(np.append(common, 0), ends)[::2] + 1
        order, common = order[at], grown
    return np.concatenate(rows), np.concatenate(distances)


def _runs(keys: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Byte ranges covered by windows, neighbours joined."""
    out = keys.assign(start=starts).drop_duplicates().sort_values(["key", "check", "start"])
    new = (out["start"].diff() != 1) | (out["key"].diff() != 0) | (out["check"].diff() != 0)
    runs = out.groupby(new.cumsum()).agg(key=("key", "first"), check=("check", "first"), start=("start", "first"), end=("start", "last"))
    return runs.assign(end=runs["end"] + LENGTH)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    before = rows["before"].to_numpy()
    row, distance = repeated_windows(rows["span"].tolist(), before)
    return _runs(rows[["key", "check"]].iloc[row], rows["start"].to_numpy()[row] + before[row] - distance)


def _sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, with a bounded length of text at a time."""
    for batch in batches:
        for part in text_slices(batch["text"].tolist()):
            yield batch.iloc[part]


def _all_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _sliced(batches):
        keys = batch["key"].to_numpy()
        for text, _, _, at, value in anchors([t.encode() for t in batch["text"]]):
            yield pd.DataFrame({"key": keys[text], "at": at, "anchor": value})


def _around(hot: bool):
    """Cut the text around the marked anchors: whole spans, or for anchors too
    frequent to compare in one task the digest of each window."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _sliced(batches):
            texts = [t.encode() for t in batch["text"]]
            marks = [np.asarray(m) for m in batch["marks"]]
            sizes = np.array([len(m) for m in marks])
            marked = np.repeat(np.arange(len(marks)), sizes) << 40 | np.concatenate(marks)
            keys = batch[["key", "check"]].reset_index(drop=True)
            for text, first, last, at, value in anchors(texts):
                wanted = np.isin(text << 40 | at, marked)
                text, first, last, at, value = (x[wanted] for x in (text, first, last, at, value))
                if not hot:
                    spans = [texts[t][a : b + LENGTH] for t, a, b in zip(text, first, last, strict=True)]
                    found = {"start": first, "before": at - first, "span": spans, "anchor": value}
                    yield keys.iloc[text].reset_index(drop=True).assign(**found)
                    continue
                for t, a, b in zip(text, first, last, strict=True):
                    digests = [hashlib.md5(texts[t][s : s + LENGTH]).digest() for s in range(a, b + 1)]
                    yield pd.DataFrame({"key": keys["key"][t], "check": keys["check"][t], "start": range(a, b + 1), "digest": digests})

    return cut


def _covered(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted maximal runs of overlapping or touching ranges."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document its id, its text (NULL as empty) and ``ranges``, the
    byte ranges (``start``, ``end``) that repeated passages cover; they may
    overlap, and are NULL where there are none."""
    text = whole_text(text_col)
    keyed = docs.select(
        F.col(id_col).alias("doc_id"),
        text.alias("text"),
        F.xxhash64(text).alias("key"),
        F.xxhash64(F.lit(1), text).alias("check"),
        F.octet_length(text).alias("n_bytes"),
    )
    long = keyed.where(F.col("n_bytes") >= LENGTH)
    texts = stored(
        long.groupBy("key", "check").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.max("n_bytes").alias("n_bytes")),
        "texts",
    )
    found = stored(long.select("key", "text").mapInPandas(_all_anchors, "key long, at int, anchor long"), "anchors")
    counts = found.groupBy("anchor").agg(
        F.min("key").alias("k0"), F.max("key").alias("k1"), F.min("at").alias("a0"), F.max("at").alias("a1"), F.count(F.lit(1)).alias("n")
    )
    # Stored, so that the join below can split a frequent anchor over tasks.
    twice = stored(counts.where("k0 != k1 or a0 != a1").select("anchor", (F.col("n") > HOT_ROWS).alias("hot")), "twice")
    marks = stored(found.join(twice, "anchor").groupBy("key", "hot").agg(F.collect_set("at").alias("marks")), "marks")

    # One document stands for all copies of its text.
    wanted = marks.join(texts.select("key", "check", "first_id"), "key")

    def around(hot: bool, schema: str) -> DataFrame:
        side = small_arrays(wanted.where(F.col("hot") == F.lit(hot)).drop("hot"), "marks")
        own = long.join(side, ["key", "check"]).where(F.col("doc_id").eqNullSafe(F.col("first_id")))
        return own.select("key", "check", "text", "marks").mapInPandas(_around(hot), schema)

    total = marks.agg(F.sum(F.size("marks"))).first()[0] or 0
    tasks = total // TASK_ROWS + 1
    spans = around(False, "key long, check long, start int, before int, span binary, anchor long")
    ranges = spans.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks))).applyInPandas(_compare, SPANS)
    if not marks.where("hot").isEmpty():
        windows = stored(around(True, "key long, check long, start int, digest binary"), "windows").distinct()
        # Stored for the same reason as above: one window may repeat in a third of all texts.
        again = stored(windows.groupBy("digest").count().where("count > 1").select("digest"), "repeated-windows")
        ranges = ranges.unionByName(
            windows.join(again, "digest").select("key", "check", "start", (F.col("start") + LENGTH).alias("end"))
        )
    whole = texts.where("copies > 1").select("key", "check", F.lit(0).alias("start"), F.col("n_bytes").alias("end"))
    ranges = ranges.unionByName(whole).groupBy("key", "check").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return keyed.join(small_arrays(stored(ranges, "ranges"), "ranges"), ["key", "check"], "left").select("doc_id", "text", "ranges")


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes).

    A byte is removed when a string of ``LENGTH`` bytes that covers it also
    starts anywhere else in the corpus, the same document included. Cuts may
    fall inside a character, so ``kept`` is binary. NULL and empty texts have
    no bytes. Repeated rows repeat each other. An empty table gives no rows;
    other columns are ignored.
    """

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _sliced(batches):
            rows = []
            for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
                raw = text.encode()
                runs = _covered([(r["start"], r["end"]) for r in ranges]) if ranges is not None else []
                edges = [0, *(x for run in runs for x in run), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(raw), len(raw) - len(kept), len(runs), kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield out.assign(doc_id=batch["doc_id"].array)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    found = repeated_ranges(docs, id_col, text_col)
    return found.withColumn("doc_id", F.col("doc_id").cast("long")).mapInPandas(remove, schema)
