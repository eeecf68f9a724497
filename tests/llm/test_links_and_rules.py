"""Urls against a plain union-find, licences against a plain search for
ordered sentences. All addresses and texts here are made up."""

from __future__ import annotations

import random
import re

from borneflow.llm import license_scan
from borneflow.llm.license_scan import scan_licenses
from borneflow.llm.url_rules import DEFAULT_RULES, judge_urls
from tests.llm.conftest import as_docs, prose


def plain_rule(url):
    host, slash, rest = url.split("://", 1)[1].partition("/")
    path = slash + rest.split("?")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in DEFAULT_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return max(fits, default=(0, None, None))[1:]


def plain_verdicts(pages, links):
    """Own rule, else an alias that is allowed, else one that is blocked."""
    top = {}

    def root(url):
        name = url.split("://", 1)[1].rstrip("/")
        while top.setdefault(name, name) != name:
            name = top[name]
        return name

    for a, b in links:
        top[root(a)] = root(b)
    said = {}
    for url in [u for _, u in pages] + [u for link in links for u in link]:
        said.setdefault(root(url), set()).add(plain_rule(url)[1])
    out = {}
    for page, url in pages:
        rule, verdict = plain_rule(url)
        votes = said[root(url)]
        out[page] = (rule, verdict or ("allow" if "allow" in votes or "block" not in votes else "block"))
    return out


def test_verdicts_match_union_find(spark):
    draw = random.Random(5)
    hosts = ["example.com", "www.example.com", "a.net", "b.net", "c.org", "d.org", "e.org", "f.io"]
    weights = [1, 1, 3, 3, 20, 20, 20, 20]

    def address():
        path = draw.choice(["", "/", "/en/", "/es/", "/fr/", "/x/", "/es", "/de/"]) if draw.random() < 0.5 else f"/p/{draw.randrange(60)}"
        return f"{draw.choice(['http', 'https'])}://{draw.choices(hosts, weights)[0]}{path}"

    pages, links, rows = [], [], []
    for k in range(500):
        url, html = address(), "<p>text</p>"
        if draw.random() < 0.45:
            links.append((url, address()))
            tag = draw.choice(['<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'])
            html = tag.format(links[-1][1]) + html
        pages.append((k, url))
        rows.append((k, url, html))
    expected = plain_verdicts(pages, links)
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == expected
    # The case is worth testing only if aliases decide some pages.
    assert {v for rule, v in expected.values() if rule is None} == {"allow", "block"}


def words_of(text):
    return re.findall(r"[a-z0-9]+(?:[.+-][a-z0-9]+)*", text.lower())


def plain_licenses(text, sentences):
    words, known, k = words_of(text), [], 0
    while k < len(words):
        fits = [(len(s), name) for name, s in sentences.items() if words[k : k + len(s)] == s]
        size, name = max(fits, default=(1, None))
        known.append(name)
        k += size
    found = []
    for license_id, wanted in sorted(license_scan.RULES, key=lambda r: -len(r[1])):
        while True:
            hit = []
            for name in wanted:
                after = hit[-1] + 1 if hit else 0
                hit.append(known.index(name, after) if name in known[after:] else len(known))
            if hit[-1] >= len(known):
                break
            for k in hit:
                known[k] = None
            found.append(license_id)
    return sorted(found)


def test_licences_match_plain_search(spark):
    draw = random.Random(6)
    texts = {name: s for name, s in license_scan.SENTENCES.items() if "*" not in s}
    groups = [[n for n in texts if n.startswith(start)] for start in ("bsd", "mit", "apache", "")]
    docs = []
    for k in range(400):
        names = draw.choices(draw.choice(groups), k=draw.randint(0, 9))
        if draw.random() < 0.5:
            names.sort(key=list(texts).index)
        parts = []
        for name in names:
            words = texts[name].split(" ")
            if len(words) > 12 and draw.random() < 0.2:
                # A long sentence with a word missing is not known; short notices have several wordings.
                del words[len(words) // 2]
            lines = "".join(w + draw.choice([" ", " ", " ", "\n# "]) for w in words)
            parts += [lines.upper() if draw.random() < 0.2 else lines, f"\n{prose(k, 6)}.\n" if draw.random() < 0.5 else "\n"]
        docs.append("".join(parts))
    sentences = {name: words_of(s) for name, s in texts.items()}
    found = {r.doc_id: sorted(s.license for s in r.spans) for r in scan_licenses(as_docs(spark, docs)).collect()}
    expected = {k: plain_licenses(text, sentences) for k, text in enumerate(docs)}
    assert {k: (docs[k], found[k], expected[k]) for k in found if found[k] != expected[k]} == {}
    assert len({x for names in expected.values() for x in names}) > 10
