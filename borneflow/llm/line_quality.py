"""Quality rules with line labelling by a linear-chain random field.

Each line of a document is content or boilerplate. A two-state conditional
random field scores a line by its features and by the label of the line
before; Viterbi decoding finds the best labels of the whole document. A
document whose words lie mostly on boilerplate lines is rejected, as is one
that fails the plain rules on length and repetition.

The field is fitted on a bounded sample of documents with quality labels.
Line labels aren't given, so fitting starts from the documents' labels and
relabels the lines of poor documents with what the field has learnt so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
SAMPLE_DOCS = 2_000
FEATURES = 9


SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, n_lines long"
)


def text_counts(words: list[bytes], text: str, raw: bytes) -> tuple[int, int, int]:
    """(code points in words, symbols, words in repeated 3-word windows)."""
    blanks = len(raw) - len(raw.translate(None, b" \t\n\v\f\r"))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    windows = list(zip(words, islice(words, 1, None), islice(words, 2, None), strict=False))
    seen = Counter(windows)
    repeated = 0
    if len(seen) < len(windows):
        upto = 0
        for i, w in enumerate(windows):
            if seen[w] > 1:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    return len(text) - blanks, symbols, repeated


def line_features(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, int]:
    """Features of the lines that hold a word, their word counts, and how many
    of them repeat an earlier line."""
    rows, sizes, seen = [], [], set()
    repeats = 0
    for line in lines:
        words = line.split()
        n = len(words)
        if not n:
            continue
        again = line in seen
        seen.add(line)
        repeats += again
        chars = len(line)
        symbols = chars - len(line.translate(None, b"#*$%&|<>{}=_~^\\"))
        letters = line.translate(None, b" \t\n\v\f\r.,;:!?'\"()-0123456789")
        capitals = len(letters) - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        rows.append(
            (
                1.0,
                min(symbols / n, 1.0),
                min(line.count(b"!!") / n, 1.0),
                min(2.0 * capitals / max(len(letters), 1), 1.0),
                float(n < 4),
                1.0 - len(set(words)) / n if n > 20 else 0.0,
                float(again),
                min(4.0 * (chars - len(line.translate(None, b"0123456789"))) / chars, 1.0),
                float(words[-1][-1:] in b".!?:\"')"),
            )
        )
        sizes.append(n)
    return np.array(rows, dtype=float).reshape(-1, FEATURES), np.array(sizes, dtype=float), repeats


@dataclass(frozen=True)
class LineField:
    """Weights of the field. State 1 is content; ``emit`` scores a line as
    content, ``step[a, b]`` a line of label b after one of label a."""

    emit: np.ndarray
    step: np.ndarray

    def decode(self, features: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi labels of every document of a batch, line by line for all
        documents at once."""
        sizes = np.array([len(f) for f in features])
        order = np.argsort(-sizes, kind="stable")
        longest = int(sizes.max(initial=0))
        if not longest:
            return [np.zeros(0, dtype=np.int8) for _ in features]
        score = np.concatenate([features[i] for i in order]) @ self.emit
        starts = np.concatenate([[0], np.cumsum(sizes[order])])[:-1]
        active = [int(np.searchsorted(-sizes[order], -t, side="left")) for t in range(longest)]
        back = np.zeros((len(score), 2), dtype=np.int8)
        best = np.zeros((len(features), 2))
        for t, n in enumerate(active):
            at = starts[:n] + t
            if t:
                ways = best[:n, :, None] + self.step[None]
                back[at] = ways.argmax(axis=1)
                best[:n] = ways.max(axis=1)
            best[:n, 1] += score[at]
        labels = np.zeros(len(score), dtype=np.int8)
        state = best.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            # Documents that end here start from their best last label.
            labels[at] = state[:n]
            if t:
                state[:n] = back[at, state[:n]]
        out: list[np.ndarray] = [np.zeros(0, dtype=np.int8)] * len(features)
        for k, i in enumerate(order):
            out[i] = labels[starts[k] : starts[k] + sizes[i]]
        return out


def _expected(score: np.ndarray, sizes: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line to be content, and expected label pairs weighted
    per document, by the forward-backward algorithm. ``score`` has a row for
    each document, padded after its ``sizes`` lines."""
    docs, longest = score.shape
    emit = np.stack([np.zeros_like(score), score], axis=2)
    ahead, behind = np.zeros((docs, longest, 2)), np.zeros((docs, longest, 2))
    ahead[:, 0] = emit[:, 0]
    for t in range(1, longest):
        ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + step[0], ahead[:, t - 1, 1:] + step[1]) + emit[:, t]
    for t in range(longest - 2, -1, -1):
        after = behind[:, t + 1] + emit[:, t + 1]
        behind[:, t] = np.where(
            (t + 1 < sizes)[:, None], np.logaddexp(step[:, 0] + after[:, :1], step[:, 1] + after[:, 1:]), 0.0
        )
    last = ahead[np.arange(docs), sizes - 1]
    total = np.logaddexp(last[:, 0], last[:, 1])[:, None]
    inside = np.arange(longest) < sizes[:, None]
    content = np.where(inside, np.exp(np.minimum(ahead[:, :, 1] + behind[:, :, 1] - total, 0)), 0.0)
    pairs = ahead[:, :-1, :, None] + step + (emit + behind)[:, 1:, None, :] - total[:, :, None, None]
    return content, np.where(inside[:, 1:, None, None], np.exp(np.minimum(pairs, 0)), 0.0)


def fit_field(features: list[np.ndarray], good: list[bool], rounds: int = 3, steps: int = 40) -> LineField:
    """Fit the field by gradient ascent on the likelihood of line labels.

    Lines of good documents are content. Lines of poor documents start as
    boilerplate; after each round those that the field takes for content by
    their own features are relabelled."""
    kept = [(f, g) for f, g in zip(features, good, strict=True) if len(f)]
    emit, step = np.zeros(FEATURES), np.zeros((2, 2))
    if len({g for _, g in kept}) < 2:
        # Nothing to learn from: every line is content.
        return LineField(np.eye(FEATURES)[0], step)
    sizes = np.array([len(f) for f, _ in kept])
    x = np.zeros((len(kept), sizes.max(), FEATURES))
    for k, (f, _) in enumerate(kept):
        x[k, : len(f)] = f
    inside = np.arange(sizes.max()) < sizes[:, None]
    fine = np.array([g for _, g in kept])
    y = np.where(inside & fine[:, None], 1.0, 0.0)
    # Every document weighs the same, and so do good and poor documents as a whole.
    weight = np.where(fine, 0.5 / fine.sum(), 0.5 / (~fine).sum()) / sizes
    for _ in range(rounds):
        emit_speed, step_speed = np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)
        seen = np.einsum("ita,itb,it->itab", *(np.stack([1 - z, z], axis=2) for z in (y[:, :-1], y[:, 1:])), inside[:, 1:])
        for _ in range(steps):
            content, pairs = _expected(x @ emit, sizes, step)
            emit_slope = np.einsum("itf,it,i->f", x, y - content, weight) - 0.001 * emit
            step_slope = np.einsum("itab,i->ab", seen - pairs, weight) - 0.001 * step
            emit_speed += emit_slope**2
            step_speed += step_slope**2
            emit = emit + 0.5 * emit_slope / np.sqrt(emit_speed)
            step = step + 0.2 * step_slope / np.sqrt(step_speed)
        y = np.where(inside & (fine[:, None] | (x @ emit > 0)), 1.0, 0.0)
    return LineField(emit, step)


def train_line_field(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LineField:
    """Fit the field on at most ``sample_docs`` labelled documents, chosen by
    a hash of their id."""
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_docs)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    # One text for each id, however often rows repeat it.
    rows = rows.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [line_features(t.encode().split(b"\n"))[0] for t in b["text"]]
            # A long document counts as much as a short one; 200 of its lines describe it.
            found = [f[np.linspace(0, len(f) - 1, min(len(f), 200)).astype(int)] for f in found]
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"], "lines": [f.ravel() for f in found]})

    sample = rows.mapInPandas(measured, "doc_id long, quality int, lines array<double>").toPandas()
    sample = sample.sort_values("doc_id")
    features = [np.asarray(x, dtype=float).reshape(-1, FEATURES) for x in sample["lines"]]
    return fit_field(features, [q == 1 for q in sample["quality"]])


def judge_texts(texts: list[str | None], field: LineField, min_content: float = MIN_CONTENT_SHARE) -> pd.DataFrame:
    """Counts and verdict of each text; ``judge_quality`` describes them."""
    rows, features, sizes = [], [], []
    for text in texts:
        text = text or ""
        raw = text.encode()
        words = raw.split()
        f, n, dup_lines = line_features(raw.split(b"\n"))
        chars, symbols, repeated = text_counts(words, text, raw)
        rows.append((len(words), chars, symbols, dup_lines, repeated, len(f)))
        features.append(f)
        sizes.append(n)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    out = pd.DataFrame(rows, columns=names, dtype="int64")
    out["base_failed"] = (out.n_words < MIN_WORDS) | (100 * out.n_repeat_words > MAX_REPEAT_PERCENT * out.n_words)
    labels = field.decode(features)
    out["content_share"] = [float(y @ n / n.sum()) if len(n) else 0.0 for y, n in zip(labels, sizes, strict=True)]
    out["kept"] = ~out.base_failed & (out.content_share >= min_content)
    return out


def judge_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the counts of its words, symbols, repeated
    lines and repeated word windows, ``base_failed`` (too short or too
    repetitive), ``content_share`` (share of words on content lines) and
    ``kept``.

    NULL and empty texts have no words and fail. Repeated rows are judged one
    by one; an empty table gives no rows; other columns are ignored.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield judge_texts(batch["text"].tolist(), field).assign(doc_id=batch["doc_id"].array)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(judge, SCHEMA)


def keep_good_documents(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = judge_texts(batch.column(text_col).to_pylist(), field)["kept"]
            yield batch.filter(pa.array(kept, type=pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
