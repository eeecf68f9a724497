"""Phrases whose words occur together far more often than apart.

Every word starts a suffix of its piece of text, cut after ``MAX_WORDS``
words. Suffixes are dealt to groups by their first word, and a word that starts
more suffixes than a group may hold is split by its second and third word.
Each group then builds its part of the suffix tree on its own: the leaves are
its distinct suffixes, and the count of a phrase is the total of the leaves
below it.

Equal suffixes are counted before they leave a task, so a phrase that fills a
third of the corpus brings a group no more rows than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borneflow.llm.common import stored, text_slices, whole_text

MAX_WORDS = 3
# Suffixes that one group may hold, and words and pairs that may be split over groups.
GROUP_SUFFIXES = 250_000
MAX_SPLIT = 100_000
# Texts that a task turns into Python objects at once.
PIECE_ROWS = 1_000
# Phrases of a language that are ranked in one task before the final ranking.
RANK_ROWS = 200_000

# A-Z become small, the ends of pieces line feeds and tabs blanks.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" "
)
_COUNTS = "lang string, phrase string, n long"


def _joined(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))


def distinct_suffixes(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct suffixes of all pieces: the words, the suffixes in order as
    places of their words (-1 after the end of a piece) and their counts."""
    laid = b"\n".join(texts).translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
    coded = pa.array([*laid, b"\n", b"", b"\n"], pa.binary()).dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    mark, empty = (words.index(pa.scalar(w, pa.binary())).as_py() for w in (b"\n", b""))
    codes = codes[codes != empty]
    codes[codes == mark] = -1
    first, second, third = codes[:-2], codes[1:-1], codes[2:]
    starts = first >= 0
    first, second, third = first[starts], second[starts], np.where(second < 0, -1, third)[starts]
    size = len(words) + 1
    pairs, pair = np.unique(first * size + second + 1, return_inverse=True)
    keys, counts = np.unique(pair * size + third + 1, return_counts=True)
    pair = pairs[keys // size]
    return words, np.stack([pair // size, pair % size - 1, keys % size - 1], axis=1), counts


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    # A whole batch of texts as Python objects would take several times its size.
    for piece in (b.slice(at, PIECE_ROWS) for b in batches for at in range(0, b.num_rows, PIECE_ROWS)):
        langs, texts = piece.column("lang").to_pylist(), piece.column("text").cast(pa.binary()).to_pylist()
        for part in text_slices(texts):
            held: dict[str, list[bytes]] = {}
            for lang, text in zip(langs[part], texts[part], strict=True):
                held.setdefault(lang, []).append(text)
            yield from held.items()


def _listed(split: dict[str, list[str]], lang: str, phrases: pa.Array) -> np.ndarray:
    """Which phrases are among those to split."""
    known = pa.array([p.encode() for p in split.get(lang, [])], pa.binary())
    return pc.is_in(phrases, value_set=known).to_numpy(zero_copy_only=False)


def _batch(lang: str, **columns: pa.Array) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    text = {k: v.cast(pa.string()) if pa.types.is_binary(v.type) else v for k, v in columns.items()}
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * size, pa.string()), **text})


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs, per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, held in _by_language(batches):
            words, suffixes, counts = distinct_suffixes(held)
            total = np.bincount(suffixes[:, 0], counts, len(words)).astype(np.int64)
            used = np.flatnonzero(total)
            yield _batch(lang, phrase=words.take(pa.array(used)), n=pa.array(total[used]))

    return texts.mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, first_words: dict[str, list[str]]) -> DataFrame:
    """How often each pair that starts with one of the given words occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, held in _by_language(batches):
            words, suffixes, counts = distinct_suffixes(held)
            wanted = _listed(first_words, lang, words)[suffixes[:, 0]] & (suffixes[:, 1] >= 0)
            keys, at = np.unique(suffixes[wanted, 0] * len(words) + suffixes[wanted, 1], return_inverse=True)
            total = np.bincount(at, counts[wanted], len(keys)).astype(np.int64)
            phrase = _joined(words.take(pa.array(keys // len(words))), words.take(pa.array(keys % len(words))))
            yield _batch(lang, phrase=phrase, n=pa.array(total))

    return texts.mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _to_split(counts: DataFrame) -> dict[str, list[str]]:
    """The phrases that start more suffixes than a group may hold; of more
    than ``MAX_SPLIT`` the most frequent."""
    out: dict[str, list[str]] = {}
    for r in counts.where(F.col("n") > GROUP_SUFFIXES).orderBy(F.desc("n")).limit(MAX_SPLIT).collect():
        out.setdefault(r.lang, []).append(r.phrase)
    return out


def _dealt(texts: DataFrame, split_words: dict[str, list[str]], split_pairs: dict[str, list[str]]) -> DataFrame:
    """Suffixes by prefix: ``depth`` is the number of words in the prefix, and
    ``suffixes`` lists what follows the first word, with counts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, held in _by_language(batches):
            words, suffixes, counts = distinct_suffixes(held)
            # A word alone is counted already.
            longer = suffixes[:, 1] >= 0
            suffixes, counts = suffixes[longer], counts[longer]
            if not len(counts):
                continue
            no_word = pa.array([b""], pa.binary())
            first, second, third = (pa.concat_arrays([words, no_word]).take(pa.array(c % (len(words) + 1))) for c in suffixes.T)
            depth = 1 + _listed(split_words, lang, words)[suffixes[:, 0]].astype(np.int32)
            deep = np.flatnonzero(depth == 2)
            depth[deep[_listed(split_pairs, lang, _joined(first.take(pa.array(deep)), second.take(pa.array(deep))))]] = 3
            new = np.ones(len(counts), dtype=bool)
            change = suffixes[1:] != suffixes[:-1]
            new[1:] = change[:, 0] | ((depth[1:] > 1) & change[:, 1]) | ((depth[1:] > 2) & change[:, 2])
            starts = np.flatnonzero(new)
            entries = _joined(second, third, pa.array(counts).cast(pa.string()).cast(pa.binary()))
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(counts)).astype(np.int32)), entries)
            at = pa.array(starts)
            empty = pa.scalar(b"", pa.binary())
            yield _batch(
                lang,
                first=first.take(at),
                second=pc.if_else(pa.array(depth[starts] > 1), second.take(at), empty),
                third=pc.if_else(pa.array(depth[starts] > 2), third.take(at), empty),
                depth=pa.array(depth[starts]),
                suffixes=pc.binary_join(lists, pa.scalar(b"\n", pa.binary())),
            )

    return texts.mapInArrow(deal, "lang string, first string, second string, third string, depth int, suffixes string")


def _subtree(min_count: int):
    """Counts of the phrases of two and more words below a group's prefixes."""

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = pc.split_pattern(table["suffixes"].combine_chunks(), "\n")
        owner = pc.list_parent_indices(lists)
        parts = pc.list_flatten(pc.split_pattern(pc.list_flatten(lists), " "))
        second, third, n = (parts.take(pa.array(np.arange(k, len(parts), 3))) for k in range(3))
        rows = pa.table(
            {
                "lang": table["lang"].take(owner),
                "first": table["first"].take(owner),
                "second": second,
                "third": third,
                "whole": pc.less(table["depth"].take(owner), 3),
                "n": n.cast(pa.int64()),
            }
        )
        names = ["lang", "first", "second", "third"]
        leaves = rows.group_by([*names, "whole"]).aggregate([("n", "sum")])
        # Pairs that were split over groups are counted already.
        pairs = leaves.filter(leaves["whole"]).group_by(names[:3]).aggregate([("n_sum", "sum")])
        found = []
        for nodes, total, width in ((leaves.filter(pc.not_equal(leaves["third"], "")), "n_sum", 4), (pairs, "n_sum_sum", 3)):
            nodes = nodes.filter(pc.greater_equal(nodes[total], min_count))
            phrase = pc.binary_join_element_wise(*(nodes[c] for c in names[1:width]), " ")
            found.append(pa.table({"lang": nodes["lang"], "phrase": phrase, "n": nodes[total]}))
        return pa.concat_tables(found)

    return build


def phrase_counts(docs: DataFrame, min_count: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of all phrases of up to ``MAX_WORDS`` words
    that occur at least ``min_count`` times, as ``lang``, ``phrase``, ``n``."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), whole_text(text_col).alias("text"))
    words = stored(count_words(texts), "words")
    split_words = _to_split(words)
    counted = [words]
    split_pairs: dict[str, list[str]] = {}
    if split_words:
        pairs = stored(count_pairs(texts, split_words), "pairs")
        split_pairs = _to_split(pairs)
        listed = [(lang, p) for lang, phrases in split_pairs.items() for p in phrases]
        if listed:
            split = docs.sparkSession.createDataFrame(listed, "lang string, phrase string")
            counted.append(pairs.join(F.broadcast(split), ["lang", "phrase"]))
    groups = (words.agg(F.sum("n")).first()[0] or 0) // GROUP_SUFFIXES + 1
    group = F.pmod(F.xxhash64("lang", "first", "second", "third"), F.lit(groups)).alias("group")
    dealt = _dealt(texts, split_words, split_pairs).select(group, "lang", "first", "depth", "suffixes")
    phrases = dealt.groupBy("group").applyInArrow(_subtree(min_count), _COUNTS)
    for known in counted:
        phrases = phrases.unionByName(known.where(F.col("n") >= min_count))
    return words, stored(phrases, "phrases")


def _with_count(rows: DataFrame, part: str, phrases: DataFrame, often: int, name: str) -> DataFrame:
    """Add the count of the phrase in column ``part``. The few phrases above
    ``often`` are broadcast, since many rows share them; others are in at most
    a bounded share of the rows."""
    known = phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias("_n"))
    top = known.where(F.col("_n") > often).withColumnRenamed("_n", "_top")
    joined = rows.join(F.broadcast(top), ["lang", part], "left")
    rare = joined.where("_top is null").join(known.where(F.col("_n") <= often), ["lang", part])
    return (
        joined.where("_top is not null")
        .withColumnRenamed("_top", name)
        .unionByName(rare.drop("_top").withColumnRenamed("_n", name))
    )


def _score(count: str, left: str, right: str) -> Column:
    """floor(1000000 * count^2 / (left * right)), exact beyond 64 bits."""
    a, l, r = (f"cast({c} as decimal(15, 0))" for c in (count, left, right))
    return F.expr(f"({a} * {a} * cast(1000000 as decimal(7, 0))) div ({l} * {r})")


def mine_phrases(
    docs: DataFrame,
    min_count: int = 10,
    absorb_percent: int = 50,
    top: int = 2_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, best first:
    ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts
    of its two parts), ``n`` (words of the language) and ``score``, the
    millionfold of ``a * a / (l * r)`` rounded down.

    Text is cut at punctuation and line ends, and A-Z count as small letters.
    A phrase is cut where its score is lowest, at the first such place. One
    that lies in a longer phrase in at least ``absorb_percent`` of its
    occurrences is left out. Ties go to the more frequent phrase, then to the
    smaller text. NULL and empty texts have no words, and a NULL language is
    'und'. Repeated rows count as often as they occur; an empty table gives no
    rows; other columns are ignored.
    """
    words, phrases = phrase_counts(docs, min_count, text_col, lang_col)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("total"))
    # At most 50,000 phrases of each length can be that frequent.
    often = (words.agg(F.sum("n")).first()[0] or 0) // 50_000
    part = F.split("phrase", " ")
    longer = phrases.where(F.size(part) > 1).select("lang", "phrase", F.col("n").alias("a"), part.alias("w"))
    cuts = longer.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.expr("array_join(slice(w, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("right"),
    )
    counted = _with_count(_with_count(cuts, "left", phrases, often, "l"), "right", phrases, often, "r")
    lowest = F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")
    scored = counted.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    inner = (
        longer.where(F.size("w") == MAX_WORDS)
        .select("lang", "a", F.explode(F.expr("array(concat_ws(' ', w[0], w[1]), concat_ws(' ', w[1], w[2]))")).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("within"))
    )
    left = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < absorb_percent * F.col("a"))
    )
    left = stored(left.drop("within"), "scored-phrases")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each part of a language is ranked alone first.
    parts = left.count() // RANK_ROWS + 1
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    first = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part_of).orderBy(*best))).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    return (
        first.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .join(sizes, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )
