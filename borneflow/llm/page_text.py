"""Main text of web pages by the maximum-scoring stretch of a page.

A page is a sequence of words and tags. Words score positive and tags
negative; one linear scan finds the contiguous stretch with the highest sum.
What a tag costs is learnt from pages that mark their article themselves: a
tag that lies outside the article twice as often as inside costs two words.

Elements that never belong to an article (menus, adverts, forms, comments and
the like, known by their tag, class or id) count as one tag each, and their
words are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2_000
# Weight of the prior cost of a tag, in occurrences.
PRIOR = 5.0

# Elements whose content is not markup, and what ends each.
RAW = {
    n: re.compile(f"</{n}(?=[\\s/>])", re.IGNORECASE | re.ASCII)
    for n in ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")
}
SKIPPED = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "noscript", "template", "svg", "math", "object", "audio", "video", "canvas"}
LANDMARKS = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "area", "br", "embed", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "li", "dl", "dt", "dd", "figure", "figcaption", "hr"}
GROUPS = {"div", "section"}
TABLES = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup", "col"}
PAGE_PARTS = {"html", "head", "body", "header", "base", *LANDMARKS}
KNOWN = INLINE | TEXT_BLOCKS | GROUPS | TABLES | PAGE_PARTS | SKIPPED
# An open element of the first set ends where one of its kind starts, unless one of the second set lies between.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# First or last part of class names and ids of elements that aren't part of an article.
HINTS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal "
    "nav navbar navigation newsletter notice notices notification pagination pager popup promo promoted promotion related reply replies "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
NOT_HINTS = {"has", "with", "no", "without", "is"}

TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
PLAIN_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)([^>]*)>")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
PARTS = re.compile("[^a-z]+")


def _hinted(attributes: str) -> bool:
    for match in NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").split():
            parts = [p for p in PARTS.split(re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower()) if p]
            if parts and parts[0] not in NOT_HINTS and (parts[0] in HINTS or parts[-1] in HINTS):
                return True
    return False


def _markup(html: str) -> Iterator[tuple[str, str, str]]:
    """(text before, tag name with a leading '/' if it closes, attributes) of
    every tag; comments and raw elements are passed over."""
    at = text_from = 0
    text: list[str] = []
    quoted = comments = True
    while (at := html.find("<", at)) >= 0:
        if html.startswith(("<!", "<?"), at):
            end = html.find("-->", at + 4) if comments and html.startswith("<!--", at) else -1
            if end < 0:
                # No later comment is closed either.
                comments = comments and not html.startswith("<!--", at)
                end = html.find(">", at)
            if end < 0:
                break
            text.append(html[text_from:at])
            at = text_from = html.index(">", end) + 1
            continue
        match = TAG.match(html, at) if quoted else None
        if match is None and html[at + 1 : at + 3].strip("/")[:1].isalpha():
            # An open quote runs to the end of the page: from here on quotes don't count.
            match = PLAIN_TAG.match(html, at)
            quoted = False
            if match is None:
                break
        if match is None:
            at += 1
            continue
        name = match[1].lower()
        closes = html[at + 1] == "/"
        text.append(html[text_from:at])
        at = text_from = match.end()
        if name in RAW:
            if not closes:
                end = RAW[name].search(html, at)
                at = text_from = (html.find(">", end.end()) + 1 or len(html)) if end else len(html)
            continue
        yield "".join(text), "/" + name if closes else name, match[2]
        text = []
    # An unfinished tag at the end isn't text.
    rest = html[text_from:] if at < 0 else html[text_from:at]
    yield "".join([*text, rest]), "", ""


def _last(open_: list[str], names: set[str]) -> int:
    """Place of the innermost open element of the given names."""
    return next(i for i in range(len(open_) - 1, -1, -1) if open_[i] in names)


def page_tokens(html: str) -> list[tuple[str, int, int, str, int]]:
    """The page as (kind, words, block, text, landmark) in order. ``kind`` is
    the tag, 'skip' and the tag for an element that is left out, or 'text'.
    ``landmark`` numbers the article or main element around the token."""
    tokens: list[tuple[str, int, int, str, int]] = []
    open_: list[str] = []
    count: Counter[str] = Counter()
    skip_at = landmark_at = None
    block = landmark = landmarks = 0

    def close_to(size: int) -> None:
        nonlocal skip_at, landmark_at, landmark
        for name in open_[size:]:
            count[name] -= 1
        del open_[size:]
        if skip_at is not None and size <= skip_at:
            skip_at = None
        if landmark_at is not None and size <= landmark_at:
            landmark_at, landmark = None, 0

    for text, tag, attributes in _markup(html):
        if skip_at is None and text:
            text = unescape(text)
            tokens.append(("text", len(text.split()), block, text, landmark))
        if not tag:
            break
        name = tag.lstrip("/")
        inline = name in INLINE
        if not inline:
            block += 1
        if tag[0] == "/":
            if skip_at is None:
                tokens.append((tag, 0, block, "", 0 if name in LANDMARKS else landmark))
            if count[name]:
                close_to(_last(open_, {name}))
            continue
        if not inline and count["p"]:
            close_to(_last(open_, {"p"}))
        if name in SIBLINGS:
            same, stops = SIBLINGS[name]
            if any(count[n] for n in same):
                at = _last(open_, same | stops)
                if open_[at] in same:
                    close_to(at)
        if skip_at is None:
            left_out = name in SKIPPED or (name == "header" and landmark_at is None)
            left_out = left_out or (name not in ("html", "body", "main") and "=" in attributes and _hinted(attributes))
            tokens.append(("skip " + name if left_out else tag, 0, block, " " if name == "br" else "", landmark))
            if left_out and name not in VOID:
                skip_at = len(open_)
            elif name in LANDMARKS and landmark_at is None:
                landmarks += 1
                landmark_at, landmark = len(open_), landmarks
        # Of inline elements only those left out need their end.
        if name not in VOID and (not inline or skip_at is not None):
            open_.append(name)
            count[name] += 1
    return tokens


def _prior_cost(kind: str) -> float:
    """Cost of a tag, in words, where no page tells."""
    name = kind.lstrip("/")
    if name in PAGE_PARTS:
        return 50.0
    if kind.startswith("skip "):
        return 2.0
    return 0.05 if name in INLINE or name in TEXT_BLOCKS else 0.3 if name in TABLES else 1.0


def tag_sides(html: str) -> Counter[tuple[str, bool]]:
    """How often each tag stands inside and outside the page's article; empty
    unless the page marks exactly one."""
    tokens = page_tokens(html)
    if {t[4] for t in tokens} - {0} != {1}:
        return Counter()
    return Counter((kind, landmark == 1) for kind, _, _, _, landmark in tokens if kind != "text")


def learn_costs(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, html_col: str = "html") -> dict[str, float]:
    """Cost of every tag in words, from about ``sample_pages`` pages chosen by
    a hash of their content. Pages without a marked article teach nothing;
    without any, prior costs hold."""
    spread = F.xxhash64(html_col)
    full = pages.where(F.col(html_col).isNotNull())
    last = full.select(spread.alias("h")).orderBy("h").limit(sample_pages).agg(F.max("h")).first()[0]
    if last is None:
        return {}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total: Counter[tuple[str, bool]] = Counter()
            for html in batch["html"]:
                total.update(tag_sides(html))
            known = [(k, i, n) for (k, i), n in total.items() if k.removeprefix("skip ").lstrip("/") in KNOWN]
            yield pd.DataFrame(known, columns=["kind", "inside", "n"])

    chosen = full.where(spread <= last).select(F.col(html_col).alias("html"))
    found = chosen.mapInPandas(count, "kind string, inside boolean, n long")
    sides = found.groupBy("kind").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")).collect()
    costs = {}
    for r in sides:
        prior = _prior_cost(r.kind)
        outside = PRIOR * prior / (1 + prior)
        costs[r.kind] = (r.n - r.inside + outside) / (r.inside + PRIOR - outside)
    return costs


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """First and last place (exclusive) of the contiguous stretch with the
    highest sum above zero; the first of equal ones, (0, 0) if there is none."""
    best = total = 0.0
    found, start = (0, 0), 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str | None, costs: dict[str, float]) -> str:
    """The article of a page: one line per block, white space made single."""
    tokens = page_tokens(html or "")
    first, last = best_stretch([words if kind == "text" else -(costs.get(kind) or _prior_cost(kind)) for kind, words, *_ in tokens])
    blocks: dict[int, list[str]] = {}
    for _, _, block, text, _ in tokens[first:last]:
        if text:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, costs: dict[str, float], id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` (the article, one line
    per block) and ``n_chars``.

    NULL and empty pages, and pages without words outside menus and the like,
    have empty text. Markup that is cut off or never closed ends with the
    page. Repeated rows are read one by one; an empty table gives no rows;
    other columns are ignored.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(html, costs) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text, "n_chars": [len(t) for t in text]})

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), "url", F.col(html_col).alias("html"))
    return rows.mapInPandas(read, "page_id long, url string, text string, n_chars long")
