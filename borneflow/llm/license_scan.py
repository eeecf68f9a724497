"""Licence recognition by ordered sentence rules.

Texts are cut into normalised sentences. Sentences known from licence texts
and notices get identifiers, and a rule recognises a licence when its
identifiers occur in order. Words between them (names, years, other
sentences) don't matter; wrapped lines and comment marks are ignored. A known
sentence may hold gaps for names, and have several wordings. Notices and SPDX
lines name their licence by themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = (
    "* is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as "
    "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
# Identifier: sentence as licence texts and notices have it. "*" stands for up to GAP words, such as a name.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version.",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
    "option) any later version.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc0-notice": "To the extent possible under law, the author has waived all copyright and related or neighboring "
    "rights to this work.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement:",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
    "and to alter it and redistribute it freely, subject to the following restrictions:",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "gpl2-only-grant": "* is free software; you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License version 2 as published by the Free Software Foundation.",
    "lgpl2-grant": _GNU.format("Library", "2"),
    "lgpl21-grant": _GNU.format("Lesser", "2.1"),
    "lgpl3-grant": _GNU.format("Lesser", "3"),
    "agpl3-grant": _GNU.format("Affero", "3"),
}
# More wordings of the same sentences.
WORDINGS = (
    ("bsd-endorse", "Neither the name of * nor the names of * contributors may be used to endorse or promote products derived "
     "from this software without specific prior written permission."),
    ("bsd-endorse", "Neither the name of * may be used to endorse or promote products derived from this software without "
     "specific prior written permission."),
    ("bsd-endorse", "The name of * may not be used to endorse or promote products derived from this software without specific "
     "prior written permission."),
    ("isc-grant", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("gpl-grant", _GNU.replace("{} ", "").format("3")),
    ("gpl2-grant", _GNU.replace("{} ", "").format("2")),
)
# SPDX identifier: names that notices use, without "the" and "License" around them.
NAMES = {
    "MIT": ("MIT", "Expat"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"),
    "ISC": ("ISC",),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib",),
    "0BSD": ("0BSD", "BSD Zero Clause"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "BSD-3-Clause"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, Version 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"),
    **{
        f"{short}-{version}-only": tuple(
            f"{name}{link}{v}" for name in (f"GNU {long}", f"GNU {short}", short) for link in (" version ", ", version ", " v", " ")
            for v in {version, version.removesuffix(".0")}
        )
        for short, long, versions in (
            ("GPL", "General Public License", ("2.0", "3.0")),
            ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
            ("AGPL", "Affero General Public License", ("3.0",)),
        )
        for version in versions
    },
    "CC0-1.0": ("CC0 1.0", "CC0"),
    **{
        f"CC-{short}-4.0": (f"CC {short} 4.0", f"CC-{short}-4.0", f"Creative Commons {long} 4.0 International", f"Creative Commons {long} 4.0")
        for short, long in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
    },
}
THINGS = ("file", "project", "software", "work", "program", "library", "code", "source code", "package")
SUBJECTS = tuple(f"{a} {b} is" for a in ("this", "the") for b in THINGS)
VERBS = ("licensed", "released", "distributed", "available", "made available", "published", "provided")
# First lines of whole licence texts.
TITLES = (
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
)
# A sentence with this mark before an identifier names that licence by itself.
NAMED = "names "
SPDX = re.compile(r"(?i)SPDX-License-Identifier:[\x20\t]*([A-Za-z0-9.+()\x20-]+)")
GAP = 12
# SPDX identifier and its sentences in order. A rule that another match covers is not reported.
RULES = (
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-licensed",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-header", "apache-compliance")),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-grant",)),
    ("GPL-2.0-or-later", ("gpl2-grant",)),
    ("GPL-2.0-only", ("gpl2-only-grant",)),
    ("LGPL-2.0-or-later", ("lgpl2-grant",)),
    ("LGPL-2.1-or-later", ("lgpl21-grant",)),
    ("LGPL-3.0-or-later", ("lgpl3-grant",)),
    ("AGPL-3.0-or-later", ("agpl3-grant",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib-grant",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
)
# Every known sentence holds one of these words.
HINT = r"(?i)licen[sc]ed?\b|permi(?:ssion|tted)|copyright|redistribut|unencumbered|advertising materials|(?:released|distributed|available|published|provided)\s+under"

SCHEMA = "doc_id long, licenses array<string>, spans array<struct<license:string,start:int,end:int>>, n_known_sentences int"
_WORD = re.compile(r"[^\W_]+(?:[.+-][^\W_]+)*")
# A sentence may end at these marks before a space, or at a line's end.
_BREAK = re.compile(r"[.:;!?](?=\s|$)|\n")


def _words(sentence: str) -> tuple[str, ...]:
    return tuple(w.lower() for w in _WORD.findall(sentence))


def notices() -> Iterator[tuple[str, str]]:
    """Sentences that name a licence, each with its identifier."""
    for license_id, title in TITLES:
        yield NAMED + license_id, title
    for license_id, names in NAMES.items():
        for name in names:
            for opening in (f"{v} under {t}" for v in VERBS for t in ("", "the ", "the terms of the ", "a ")):
                yield NAMED + license_id, opening + name
                yield NAMED + license_id, f"{opening}{name} License"


SPDX_IDS = {x.lower(): x for x in (*NAMES, *(name for name, _ in RULES))}


class SentenceIndex:
    """Finds known sentences and rules in texts."""

    def __init__(self, sentences: dict[str, str], rules: tuple[tuple[str, tuple[str, ...]], ...], more: Iterable[tuple[str, str]] = ()):
        # A tree of words; None leads to the identifier of the sentence that ends there, "*" over a gap.
        self.tree: dict = {}
        for name, sentence in (*sentences.items(), *more):
            node = self.tree
            for word in re.findall(r"\*|[^*]+", sentence):
                for w in ("*",) if word == "*" else _words(word):
                    node = node.setdefault(w, {})
            node.setdefault(None, name)
        # Notices may start with what they are about; the rest of the tree is shared.
        for subject in SUBJECTS:
            node = self.tree
            for w in _words(subject):
                node = node.setdefault(w, {})
            node.update({w: self.tree[w] for w, *_ in map(_words, VERBS) if w in self.tree and w not in node})
        self.rules = rules

    def sentences(self, text: str) -> list[tuple[str, int, int]]:
        """Known sentences as (identifier, start, end), in order."""
        pieces, at = [], 0
        for stop in [*(m.end() for m in _BREAK.finditer(text)), len(text)]:
            if words := _words(text[at:stop]):
                start = at + _WORD.search(text[at:stop]).start()
                pieces.append((words, start, at + len(text[at:stop].rstrip())))
            at = stop
        found, i = [], 0
        while i < len(pieces):
            hit = None
            # Places in the tree, each with the words that a gap before it may still take.
            places = [(self.tree, 0)]
            for j in range(i, len(pieces)):
                for word in pieces[j][0]:
                    after = []
                    for node, gap in places:
                        if "*" in node:
                            after.append((node["*"], GAP - 1))
                        if word in node:
                            after.append((node[word], 0))
                        if gap:
                            after.append((node, gap - 1))
                    places = after
                    if not places:
                        break
                if name := next((node[None] for node, _ in places if None in node), None):
                    hit = (j, name)
                if not places:
                    break
            if hit:
                found.append((hit[1], pieces[i][1], pieces[hit[0]][2]))
            i = hit[0] + 1 if hit else i + 1
        for m in SPDX.finditer(text):
            # What follows "WITH" is an exception, not a licence.
            ids = re.sub(r"(?i)\bwith\s+\S+", " ", m[1])
            parts = re.split(r"(?i)\s+(?:and|or)\s+", ids.replace("(", " ").replace(")", " "))
            found += [(NAMED + SPDX_IDS.get(w[0].lower(), w[0]), m.start(), m.end(1)) for w in map(str.split, parts) if w]
        return sorted(found, key=lambda x: x[1])

    def licenses(self, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Every complete ordered occurrence of a rule; longer rules take their
        sentences first. Each rule passes over its sentences once."""
        places: dict[str, list[int]] = {}
        for k, (sentence, _, _) in enumerate(known):
            places.setdefault(sentence, []).append(k)
        used, out = set(), [(s.removeprefix(NAMED), a, b) for s, a, b in known if s.startswith(NAMED)]
        for name, wanted in sorted(self.rules, key=lambda r: -len(r[1])):
            ahead = [iter(places.get(w, ())) for w in wanted]
            while True:
                hit, at = [], -1
                for candidates in ahead:
                    at = next((k for k in candidates if k > at and k not in used), None)
                    if at is None:
                        break
                    hit.append(at)
                if len(hit) < len(wanted):
                    break
                used.update(hit)
                out.append((name, known[hit[0]][1], known[hit[-1]][2]))
        return sorted(out, key=lambda x: (x[1], x[0]))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``licenses`` (sorted SPDX
    identifiers), ``spans`` (each occurrence, in code points, end exclusive)
    and ``n_known_sentences``.

    NULL and empty texts have no licence. Repeated rows are scanned one by
    one; an empty table gives no rows; other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = SentenceIndex(SENTENCES, RULES, (*WORDINGS, *notices()))
        for batch in batches:
            known = [index.sentences(t) if t else [] for t in batch["text"]]
            spans = [index.licenses(k) for k in known]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "licenses": [sorted({s[0] for s in x}) for x in spans],
                    "spans": [[{"license": n, "start": a, "end": b} for n, a, b in x] for x in spans],
                    "n_known_sentences": [len(k) for k in known],
                }
            )

    # Texts without a hint stay in the JVM.
    text = F.when(F.col(text_col).rlike(HINT), F.col(text_col))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInPandas(scan, SCHEMA)
