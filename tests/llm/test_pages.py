"""Main text of pages: marked-up pages, other layouts and broken markup. All pages are made up."""

from __future__ import annotations

import html
import re
import time

import numpy as np

from borneflow.llm.page_text import best_stretch, extract_text, learn_costs, main_text
from tests.llm.conftest import prose


def marked_article(page):
    """The article element's blocks, for pages with plain paragraphs only."""
    found = re.search("<article>(.*?)</article>", page or "", re.DOTALL)
    blocks = re.split("</?(?:p|h1)>", re.sub("<br>", " ", re.sub("</?b>", "", found[1]))) if found else []
    lines = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def test_pages_give_their_article(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/pages.parquet")
    found = {(r.page_id, r.url, r.text, r.n_chars) for r in extract_text(pages, learn_costs(pages)).collect()}
    texts = {(r.page_id, r.url): marked_article(r.html) for r in pages.collect()}
    assert found == {(*key, text, len(text)) for key, text in texts.items()}


def layouts(seed):
    """A page of each of three layouts that mark no article, and its text."""
    lines = [prose(100 * seed + k, n) for k, n in enumerate((6, 70, 3, 90, 40))]
    junk = [prose(100 * seed + k, 12) for k in range(50, 58)]
    menu = "".join(f"<li><a href='/{k}'>{w}</a>" for k, w in enumerate(junk[0].split()))
    h, a, b, c, d = lines
    yield (
        f"<body class='has-sidebar'><header><h1>{junk[1]}</h1></header><ul class=menu>{menu}</ul><div id=content><h1>{h}</h1><p>{a}<p>{b}"
        f"<div class='ad-slot'>{junk[2]}</div><p>{c}<blockquote>{d}</blockquote></div><div class=sidebar><p>{junk[3]}</div><footer>{junk[4]}</footer>",
        lines,
    )
    yield (
        f"<div><nav><ul>{menu}</ul></nav></div><section><h2>{h}</h2><p>{a}</p><aside><p>{junk[5]}</p></aside><ul><li>{b}<li>{c}</ul><p>{d}</p></section>"
        f"<section id='comments'><div><p>{junk[6]}</p><p>{junk[7]}</p></div></section><form><label>{junk[1]}</label><input></form>",
        lines,
    )
    yield (
        f"<table><tr><td class=navbar>{menu}<td><h1>{h}</h1>{a}<br><br><i>{b}</i><p>{c}</p><script>if (a<b) '<p>{junk[2]}'</script><p>{d}</p>"
        f"<tr><td><div class='cookieNotice'>{junk[3]}</div></table>",
        [h, f"{a} {b}", c, d],
    )


def test_layouts_without_marked_articles():
    for seed in range(20):
        for page, lines in layouts(seed):
            assert main_text(page, {}) == "\n".join(lines)


def test_best_stretch_has_the_highest_sum():
    draw = np.random.default_rng(1)
    for _ in range(300):
        scores = draw.integers(-5, 6, int(draw.integers(0, 12))).tolist()
        start, end = best_stretch(scores)
        sums = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert sum(scores[start:end]) == max(sums, default=0)


def test_odd_pages(spark):
    pages = [
        (None, None),
        ("", ""),
        ("no markup &amp; a&nbsp;b\n c &lt;p&gt;", "no markup & a b c <p>"),
        ("<p>1 < 2 and 3 > 2 <3", "1 < 2 and 3 > 2 <3"),
        ("<p>one<!-- two --><p>three<!-- four", "one\nthree"),
        ("<p>wo<b>rd</b>s<p class=ad>gone<p>kept as it is<a href='x", "words\nkept as it is"),
        ("<nav>only</nav><title>a menu</title><style>p{}", ""),
        ("</p></div>stray<p title='a>b'>quoted</p>", "stray\nquoted"),
        ("<![CDATA[x]]><?xml?><!doctype html>text", "text"),
    ]
    rows = [(k, "u", page, "x") for k, (page, _) in enumerate(pages)] + [(None, None, "<p>a</p>", "x"), (0, "u", None, "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [(r.page_id, r.text) for r in extract_text(table, learn_costs(table)).collect()]
    assert sorted(found, key=str) == sorted([(k, text or "") for k, (_, text) in enumerate(pages)] + [(None, "a"), (0, "")], key=str)
    none = table.where("false")
    assert learn_costs(none) == {} and extract_text(none, {}).count() == 0


def test_long_and_hostile_pages_take_linear_time():
    many = 100_000
    start = time.monotonic()
    assert len(main_text("<p>word</p>" * many, {})) == 5 * many - 1
    for page in ("<div>" * many + "<p>a</p>" * many, "<!--" * many, "<a '>" * many, "<li><div>" * many, "<div></b>" * many, "<" * many, "<script>" * many):
        main_text(page, {})
    assert time.monotonic() - start < 60
