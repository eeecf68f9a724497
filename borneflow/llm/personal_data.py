"""Personal data: known formats, and candidates judged by boosted trees.

E-mail addresses, IP addresses, payment cards and phone numbers in their plain
formats are always reported. Generators with high recall propose further,
overlapping spans: numbers with unusual separators, spelled-out addresses.
Gradient-boosted trees score each proposal by its format and the words around
it, and a threshold calibrated on held-back rows selects those to redact.

The trees learn from the corpus itself, on a bounded sample. The plain formats
need no trees, so positive rows are unusual spellings: confirmed spans written
anew in their places, and invented ones put between the words of the texts.
Negative rows are numbers and words with the same marks that are known to be
something else, found in the texts or put there too: dates, decimals, book and
order numbers, parts of longer codes. All other proposals stay unlabelled.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER = string.ascii_letters + string.digits + "._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Any match that starts inside a number would match from its first digit too.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")
# Proposals: numbers however they are grouped, and addresses with "at" and "dot" spelled out or hidden.
NUMBER = re.compile(r"[+(]?[0-9](?:[\x20()./_-]{0,2}[0-9]){6,}")
HIDDEN_EMAIL = re.compile(
    r"[A-Za-z0-9._%+-]{2,64}\x20?(?:@|\(at\)|\[at\]|\{at\})\x20?[A-Za-z0-9-]+"
    r"(?:(?:\.|\x20\.\x20|\x20?[(\[{]dot[)\]}]\x20?)[A-Za-z0-9-]+)*",
    re.I,
)
AT = re.compile(r"(?i)@|[(\[{]at[)\]}]")
DOT = re.compile(r"(?i)\.|[(\[{]dot[)\]}]")
DATE = re.compile(
    r"(?:19|20)[0-9]{2}([-/._ ]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])(?![0-9])"
    r"|(?:0?[1-9]|[12][0-9]|3[01])([-/._ ])(?:0?[1-9]|1[0-2])\2(?:19|20)[0-9]{2}(?![0-9])"
)
DECIMAL = re.compile(r"[0-9]+\.[0-9]+|[1-9][0-9]?(?:([ .])[0-9]{3})(?:\1[0-9]{3})+")
YEARS = re.compile(r"(?:19|20)[0-9]{2}(?:[-/ ]{1,2}(?:19|20)[0-9]{2})+")
# Words that say, right before a number, that it is something else.
NAMED = re.compile(r"(?i)(?:\b(?:isbn|order|invoice|version|page|total|price|id|ref)\b[.:#]?|[#$€£])\x20?$")
HINT = r"[0-9][^0-9A-Za-z]{0,2}[0-9]|\+[0-9]|@|(?i:[(\[{]at[)\]}])"
CONTEXT = {
    "phone": re.compile(r"(?i)\b(?:phone|tel|mobile|call|fax|t[eé]l[eé]phone|telefon|tel[eé]fono|whatsapp)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|amex|iban|account|carte|karte|tarjeta)\b"),
    "mail": re.compile(r"(?i)\b(?:e-?mail|contact|write|courriel|correo|kontakt)\b"),
    "other": re.compile(r"(?i)\b(?:isbn|order|invoice|version|page|total|price|id|no|nr|ref)\b"),
}
LABELS = {
    "phone": ("phone ", "tel. ", "call ", "fax: "),
    "card": ("card ", "visa ", "carte "),
    "email": ("e-mail: ", "contact ", "write "),
    "other": ("order ", "version ", "total ", "ref ", "id "),
}
WINDOW = 40
SAMPLE_DOCS = 20_000
SAMPLE_SPANS = 20_000
PRECISION = 0.95

SCHEMA = "doc_id long, known array<struct<kind:string,start:int,end:int>>, spans array<struct<kind:string,start:int,end:int>>"
Span = tuple[str, int, int]


def _cover(spans: list[Span]) -> list[tuple[int, int]]:
    """The stretches that the spans cover, apart from each other and in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(s[1:] for s in spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _is_free(span: Span, cover: list[tuple[int, int]]) -> bool:
    before = bisect_left(cover, (span[2],))
    return not before or cover[before - 1][1] <= span[1]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    """E-mail addresses, leftmost first. Looking left from each '@' keeps the
    work in proportion to the text, however long its words are."""
    free, at = 0, text.find("@")
    while at >= 0:
        user = text[free:at]
        start = free + len(user.rstrip(USER))
        free = at + 1
        if start < at and (host := HOST.match(text, at)):
            free = host.end()
            yield "email", start, free
        at = text.find("@", free)


def known_spans(text: str) -> list[Span]:
    """Spans of the plain formats, by kind, then start."""
    out = list(_emails(text))
    # Of a long number only three digits without leading zeros can be at most 255.
    small = (m for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")))
    out += [("ip", *m.span()) for m in small]
    cards = ((m, _digits(m[0])) for m in CARD.finditer(text) if m.end() - m.start() >= 16)
    out += [("card", *m.span()) for m, d in cards if 16 <= len(d) <= 19 and _luhn(d)]
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return out


def proposals(text: str) -> list[Span]:
    """Candidate spans of high recall; they may overlap."""
    out = [("number", *m.span()) for m in NUMBER.finditer(text)]
    if "@" in text or re.search(r"(?i)[(\[{]at[)\]}]", text):
        out += [("address", *m.span()) for m in HIDDEN_EMAIL.finditer(text)]
    return out


def span_features(text: str, span: Span) -> list[float]:
    """Format and context of a proposal."""
    kind, start, end = span
    hit = text[start:end]
    digits = _digits(hit)
    groups = re.findall(r"[0-9]+", hit) or [""]
    labels = [x.strip() for x in DOT.split(AT.split(hit)[-1])] if kind == "address" else [""]
    around = text[max(0, start - WINDOW) : start] + " " + text[end : end + WINDOW]
    return [
        float(kind == "address"),
        float(len(digits)),
        float(len(groups)),
        float(max(map(len, groups))),
        float(min(map(len, groups))),
        float(len(groups[0])),
        float(hit[:1] == "+"),
        float(digits[:1] == "0"),
        float("(" in hit),
        float(len(digits) >= 12 and _luhn(digits)),
        float(len(hit) - len(digits)),
        float(hit.count(".")),
        float(len(labels)),
        float(len(labels) > 1 and labels[-1].isalpha() and len(labels[-1]) > 1),
        float(bool(DATE.match(hit) or YEARS.fullmatch(hit))),
        float(bool(DECIMAL.fullmatch(hit))),
        float(_inside_code(text, span)),
        *(float(bool(p.search(around))) for p in CONTEXT.values()),
    ]


def _inside_code(text: str, span: Span) -> bool:
    return text[max(0, span[1] - 1) : span[1]].isalnum() or text[span[2] : span[2] + 1].isalnum()


def _is_isbn(digits: str) -> bool:
    return len(digits) == 13 and digits[:3] in ("978", "979") and sum(int(d) * (1 + i % 2 * 2) for i, d in enumerate(digits)) % 10 == 0


def is_other(text: str, span: Span) -> bool:
    """Whether a proposal is known to be no personal data."""
    hit = text[span[1] : span[2]]
    if span[0] == "address":
        last = DOT.split(AT.split(hit)[-1])
        return len(last) < 2 or not re.search("[A-Za-z]", last[-1])
    digits = _digits(hit)
    return bool(
        _inside_code(text, span)
        or len(digits) > 19
        or (len(digits) > 15 and not _luhn(digits))
        or DATE.match(hit)
        or YEARS.fullmatch(hit)
        or DECIMAL.fullmatch(hit)
        or _is_isbn(digits)
        or NAMED.search(text[max(0, span[1] - 12) : span[1]])
    )


def _grouped(digits: str, size: int, mark: str) -> str:
    """Digits in groups of ``size``; the last may be longer by one."""
    groups = []
    while len(digits) >= size + 2:
        groups.append(digits[:size])
        digits = digits[size:]
    return mark.join([*groups, digits])


def _some_digits(draw: random.Random, n: int) -> str:
    return "".join(draw.choices("0123456789", k=n))


def unusual_spelling(kind: str, plain: str, draw: random.Random) -> str:
    """An e-mail address, card or phone number as no plain format has it."""
    if kind == "email":
        user, host = plain.split("@")
        left, right = draw.choice(("()", "[]", "{}"))
        space = draw.choice(("", " "))
        at, dot = (f"{space}{left}{word}{right}{space}" for word in ("at", "dot"))
        at, dot = draw.choice(((at, dot), (at, dot), (at, "."), (" @ ", "."), ("@", dot)))
        return user + at + host.replace(".", dot)
    digits = _digits(plain)
    if kind == "card":
        return _grouped(digits, 4, draw.choice((".", "/", "_", "  ", "- ")))
    size, mark = draw.choice((2, 3, 3, 4)), draw.choice(" -./")
    local = digits[1 if digits[0] in "17" else 2 :]
    return draw.choice((
        f"({local[:3]}) {_grouped(local[3:], 3, draw.choice(' -.'))}",
        f"({local[:3]}) {_grouped(local[3:], 3, draw.choice(' -.'))}",
        _grouped(local, size, mark),
        f"0{local[:2]}{draw.choice('/- ')}{_grouped(local[2:], size, draw.choice(' -'))}",
        f"0{local[:2]}{draw.choice('/- ')}{local[2:]}",
        _grouped("0" + local.lstrip("0"), size, mark),
        f"00{digits[:2]} {_grouped(digits[2:], size, mark)}",
        f"+{digits[:2]}/{_grouped(digits[2:], size, mark)}",
        local,
    ))


def _invented(draw: random.Random, words: list[str]) -> tuple[str, str]:
    """Kind and plain spelling of personal data that nobody has."""
    kind = draw.choice(("email", "card", "phone", "phone"))
    if kind == "email":
        return kind, f"{draw.choice(words)}@{draw.choice(words)}.{draw.choice(('com', 'org', 'net', 'de', 'fr', 'es'))}"
    if kind == "phone":
        return kind, "+" + draw.choice("123456789") + _some_digits(draw, draw.randint(9, 11))
    digits = draw.choice("3456") + _some_digits(draw, 14)
    return kind, next(digits + c for c in "0123456789" if _luhn(digits + c))


def _something_else(draw: random.Random, words: list[str]) -> str:
    """A number, or words around an "at", that is no personal data."""
    year, month, day = str(draw.randint(1950, 2049)), f"{draw.randint(1, 12):02}", f"{draw.randint(1, 28):02}"
    mark, many = draw.choice("-/. "), _some_digits(draw, 19)
    book = "978" + many[:9]
    book = next(book + c for c in "0123456789" if _is_isbn(book + c))
    long = many[: draw.randint(16, 19)]
    return draw.choice((
        mark.join((year, month, day)),
        mark.join((day, month, year)),
        f"{year}{month}{day}",
        f"{year}-{month}-{day} {many[:2]}:{many[2:4]}",
        f"{year}-{int(year) + draw.randint(1, 30)}",
        f"{many[0]}.{many[1 : draw.randint(7, 12)]}",
        f"{draw.randint(1, 99)}{mark if mark in ' .' else ' '}{many[:3]}{mark if mark in ' .' else ' '}{many[3:6]}",
        draw.choice((book, f"{book[:3]}-{book[3]}-{book[4:6]}-{book[6:12]}-{book[12]}")),
        many[: draw.randint(7, 12)],
        many[: draw.randint(7, 12)],
        long if not _luhn(long) else long[:-1] + str((int(long[-1]) + 1) % 10),
        f"{draw.choice(words)}{draw.choice((' @ ', '@', ' (at) '))}{draw.choice(words)}",
        f"{many[:2]} @ {many[2]}.{many[3:5]}",
    ))


def _written(text: str, start: int, end: int, new: str) -> tuple[str, Span] | None:
    """The surroundings of a place with ``new`` written there, and the
    proposal that holds it; None when there is none."""
    before = text[max(0, start - WINDOW) : start]
    piece = before + new + text[end : end + WINDOW]
    at = len(before)
    return next(((piece, s) for s in proposals(piece) if s[1] < at + len(new) and at < s[2]), None)


def training_rows(text: str) -> list[tuple[int, float, list[float]]]:
    """Place, label and features of the rows that a text gives."""
    draw = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
    known = known_spans(text)
    cover = _cover(known)
    out = [(s[1], 0.0, span_features(text, s)) for s in proposals(text)[:20] if _is_free(s, cover) and is_other(text, s)]
    made = [(1.0, s[1], s[2], unusual_spelling(s[0], text[s[1] : s[2]], draw)) for s in known[:20] if s[0] != "ip"]
    gaps = [m.start() + 1 for m in re.finditer(r"[^\W0-9] (?=[^\W0-9])", text[:20_000])]
    words = re.findall(r"[A-Za-z]{2,12}", text[:2_000])
    if gaps and words:
        for y in (1.0, 0.0, 0.0):
            at = draw.choice(gaps)
            kind, plain = _invented(draw, words)
            new = unusual_spelling(kind, plain, draw) if y else _something_else(draw, words)
            name = draw.choice(LABELS[kind if y else "other"]) if draw.random() < 0.3 else ""
            made.append((y, at, at + 1, f" {name}{new} "))
    for y, start, end, new in made:
        if hit := _written(text, start, end, new):
            out.append((start, y, span_features(*hit)))
    return out


@dataclass(frozen=True)
class BoostedTrees:
    """Depth-two regression trees on the logistic loss. Each tree is (root
    feature, root cut, two (feature, cut) children, four leaf values)."""

    base: float
    trees: tuple[tuple, ...]
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for (f, cut), kids, leaves in self.trees:
            side = (x[:, f] > cut).astype(int)
            low = np.where(side == 0, x[:, kids[0][0]] > kids[0][1], x[:, kids[1][0]] > kids[1][1]).astype(int)
            total += np.asarray(leaves)[2 * side + low]
        return 1 / (1 + np.exp(-total))


# Selects no proposal.
NOTHING = BoostedTrees(0.0, (), 1.1)


def _best_cut(x: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, float]:
    """The split with the largest gain of a Newton step on either side."""
    best = (0.0, 0, np.inf)
    for f in range(x.shape[1]):
        values, place = np.unique(x[:, f], return_inverse=True)
        g = np.cumsum(np.bincount(place, slope))
        h = np.cumsum(np.bincount(place, bend))
        gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
        if len(gain) and gain.max() > best[0]:
            k = int(gain.argmax())
            best = (float(gain[k]), f, float(values[k] + values[k + 1]) / 2)
    return best[1], best[2]


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3, precision: float = PRECISION) -> BoostedTrees:
    """Fit on four fifths of the rows; on the rest, calibrate the lowest
    threshold that reaches ``precision``."""
    if len(np.unique(y)) < 2:
        # Nothing to learn from.
        return NOTHING
    held = np.arange(len(y)) % 5 == 4
    fx, fy = x[~held], y[~held]
    base = float(np.log((fy.sum() + 1) / (len(fy) - fy.sum() + 1)))
    grown: list[tuple] = []
    score = np.full(len(fy), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = fy - p, p * (1 - p)
        root = _best_cut(fx, slope, bend)
        side = fx[:, root[0]] > root[1]
        kids = [_best_cut(fx[s], slope[s], bend[s]) if s.any() else (0, np.inf) for s in (~side, side)]
        leaf = 2 * side + np.where(side, fx[:, kids[1][0]] > kids[1][1], fx[:, kids[0][0]] > kids[0][1])
        values = rate * np.bincount(leaf, slope, 4) / (np.bincount(leaf, bend, 4) + 1)
        grown.append((root, tuple(kids), tuple(values)))
        score += values[leaf]
    model = BoostedTrees(base, tuple(grown), 1.1)
    p = model.score(x[held])
    for cut in np.linspace(0.5, 0.99, 50):
        taken = p >= cut
        if taken.any() and y[held][taken].mean() >= precision:
            return BoostedTrees(base, tuple(grown), float(cut))
    return model


def train_trees(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_spans: int = SAMPLE_SPANS) -> BoostedTrees:
    """Fit the trees on about ``sample_docs`` documents, all if there are
    fewer, chosen by a hash of their id; ``sample_spans`` bounds the rows.
    Without any text, the trees select nothing."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = zip(batch["doc_id"], batch["text"], strict=True)
            rows = [(doc_id, *row) for doc_id, text in pairs for row in training_rows(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "y", "x"])

    share = min(1.0, sample_docs / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    chosen = drawn.where("text != ''").select("doc_id", "text")
    rows = chosen.mapInPandas(measured, "doc_id long, start int, y double, x array<double>")
    rows = rows.orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(sample_spans).toPandas()
    if rows.empty:
        return NOTHING
    rows = rows.sort_values(["doc_id", "start"], kind="stable")
    return fit_trees(np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), -1), rows["y"].to_numpy())


def _structs(found: list[list[Span]]) -> list[list[dict]]:
    return [[{"kind": kind, "start": start, "end": end} for kind, start, end in spans] for spans in found]


def _named(text: str, span: Span) -> Span:
    """The kind of a selected proposal: by its marks, then its length."""
    kind = "email" if span[0] == "address" else "card" if len(_digits(text[span[1] : span[2]])) >= 16 else "phone"
    return (kind, span[1], span[2])


def find_personal_data(docs: DataFrame, trees: BoostedTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``known`` (spans of the plain
    formats, by kind, then start) and ``spans`` (those and the selected
    proposals), in code points, end exclusive.

    Selected proposals don't overlap known spans or each other; the better
    score wins. NULL and empty texts have no spans. Repeated rows are searched
    one by one; an empty table gives no rows; other columns are ignored.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            known = [known_spans(t) if t else [] for t in texts]
            cover = [_cover(k) for k in known]
            fresh = [(k, s) for k, t in enumerate(texts) if t for s in proposals(t) if _is_free(s, cover[k])]
            spans = [list(k) for k in known]
            if fresh:
                scores = trees.score(np.array([span_features(texts[k], s) for k, s in fresh]))
                for i in np.argsort(-scores, kind="stable"):
                    k, s = fresh[i]
                    if scores[i] >= trees.threshold and _is_free(s, cover[k]):
                        insort(cover[k], s[1:])
                        spans[k].append(_named(texts[k], s))
            rows = [sorted(x, key=lambda s: (KINDS.index(s[0]), s[1])) for x in spans]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "known": _structs(known), "spans": _structs(rows)})

    # Texts without digits in a row or an address mark stay in the JVM.
    text = F.when(F.col(text_col).rlike(HINT), F.col(text_col))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInPandas(search, SCHEMA)
