"""Scan for secrets: known formats, and strings that pass for random.

Known formats are assignments to secret-like names, cloud access keys and long
hexadecimal strings. Beyond those, every long token is put to a battery of
randomness tests for its inferred encoding: chi-squared uniformity over the
alphabet, runs above and below the alphabet's middle, and serial correlation
of neighbours. A token is reported when no test rejects randomness and when
ordinary writing would hardly ever produce it. What ordinary writing produces
is counted on the shorter words of the whole corpus: which letters follow each
other, and where case changes or digits begin. The level for "hardly ever" is
set per length class over the whole corpus by Benjamini and Hochberg's
false-discovery control.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borneflow.llm.common import stored, whole_text

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
MIN_ASSIGN, MIN_ACCESS, MIN_HEX, MIN_TOKEN = 6, 20, 24, 20
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Encoding: pattern of its strings, and its alphabet in order of value.
ENCODINGS = (
    ("^[0-9]+$", DIGITS),
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[a-z]+$", LOWER),
    ("^[A-Z]+$", UPPER),
    ("^[A-Z2-7]+=*$", UPPER + "234567"),
    ("^[a-z0-9]+$", LOWER + DIGITS),
    ("^[A-Z0-9]+$", UPPER + DIGITS),
    ("^[A-Za-z]+$", UPPER + LOWER),
    ("^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    ("^[A-Za-z0-9_=-]+$", UPPER + LOWER + DIGITS + "-_"),
    ("", UPPER + LOWER + DIGITS + "+/"),
)
# Coincidence rate of letters in European prose, and the share of its long tokens' characters that are digits.
PROSE_COINCIDENCE = 0.066
PROSE_DIGITS = 0.03
# Least chance of each kind of character to come next, and the share of letters that follow no habit: long names
# join words in ways that short ones don't show.
LEAST_CHANGE = 0.01
FREE_LETTERS = 0.1
REJECT_RANDOM = 0.001
DISCOVERY_RATE = 0.01
LENGTH_CLASSES = (28, 40, 64, 128)
# Matches whose starts are gathered together.
BLOCK = 500
# The histogram of -log p has this many cells per unit, up to the last cell.
CELLS, LAST_CELL = 8, 800


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _starts(steps: Column) -> Column:
    """Start of each match from ``steps`` (``gap`` before it and its
    ``length``). Starts are gathered in blocks, as each addition to an array
    copies it."""
    none = F.array().cast("array<int>")

    def block(end: Column, part: Column) -> Column:
        return F.aggregate(
            part,
            F.struct(end.alias("end"), none.alias("starts")),
            lambda a, x: F.struct(
                (a["end"] + x["gap"] + x["length"]).alias("end"),
                F.concat(a["starts"], F.array(a["end"] + x["gap"])).alias("starts"),
            ),
        )

    return F.flatten(F.aggregate(
        F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK)), lambda i: F.slice(steps, i, BLOCK)),
        F.struct(F.lit(0).alias("end"), F.array().cast("array<array<int>>").alias("starts")),
        lambda a, part: _once(
            block(a["end"], part),
            lambda r: F.struct(r["end"].alias("end"), F.concat(a["starts"], F.array(r["starts"])).alias("starts")),
        ),
    )["starts"])


def _spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of ``pattern`` as structs (``at``, ``hit``, ``part``): start in
    code points, the whole match and the asked group. The text between the
    matches gives the starts."""
    found = {
        "gaps": F.transform(F.split(text, pattern, -1), F.length),
        "hits": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
    }
    if group:
        found["parts"] = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def placed(m: Column) -> Column:
        # There is one gap more than matches: the text after the last one.
        steps = F.transform(
            F.arrays_zip(m["gaps"].alias("gap"), m["hits"].alias("hit")),
            lambda x: F.struct(x["gap"].alias("gap"), F.coalesce(F.length(x["hit"]), F.lit(0)).alias("length")),
        )
        zipped = F.arrays_zip(
            _once(steps, _starts).alias("at"), m["hits"].alias("hit"), m["parts" if group else "hits"].alias("part")
        )
        return F.filter(zipped, lambda x: x["hit"].isNotNull())

    return _once(F.struct(*[c.alias(name) for name, c in found.items()]), placed)


def _span(kind: str, x: Column) -> Column:
    return F.struct(x["at"].alias("start"), F.lit(kind).alias("kind"), (x["at"] + F.length(x["hit"])).alias("end"))


def _known(text: Column) -> dict[str, Column]:
    """Spans of each known format; texts that cannot hold one skip the search."""
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")

    def found(kind: str, pattern: str, least: int, gate: str, group: int = 0) -> Column:
        fits = F.filter(_spans(text, pattern, group), lambda x: F.length(x["part"]) >= least)
        return F.when(text.rlike(gate), F.transform(fits, lambda x: _span(kind, x))).otherwise(none)

    return {
        "assign": found("assign", ASSIGN, MIN_ASSIGN, ASSIGN, 1),
        "access": found("access", ACCESS, MIN_ACCESS, "AKIA[A-Z0-9]{16}"),
        # Runs shorter than asked are never reported, and a longer run is one match either way.
        "hex": found("hex", HEX[:-1] + "{%d,}" % MIN_HEX, MIN_HEX, r"(?<![0-9a-f])[0-9a-f]{%d}" % MIN_HEX),
    }


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, within 0.005 in the
    middle and a small factor in the tail."""
    tail = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z >= 0, tail).otherwise(1 - tail)


SYMBOLS = "+/_=-"
# Kinds of characters: lower case, upper case, digits, others.
KINDS = "aA0-"


@dataclass(frozen=True)
class Writing:
    """Log-likelihoods of the next character in ordinary writing.

    ``letters`` has them for a letter after each letter (27 by 27; 0 stands
    for anything else), ``kinds`` for a kind of character after two others,
    with the choice among digits or symbols included."""

    letters: tuple[float, ...]
    kinds: tuple[float, ...]


def learn_writing(docs: DataFrame, text_col: str = "text") -> Writing:
    """Count what follows what in all words too short to be tested. The
    driver gets one row per letter pair and three kinds."""
    words = docs.select(F.explode(F.split(text_col, "[^A-Za-z0-9+/_=-]+")).alias("word"))
    counted = words.where(F.length("word").between(3, MIN_TOKEN - 1)).groupBy("word").count()
    three = counted.select("count", F.explode(F.expr("transform(sequence(1, length(word) - 2), i -> substring(word, i, 3))")).alias("three"))
    kinds = "a" * 26 + "A" * 26 + "0" * 10 + "-" * len(SYMBOLS)
    rows = three.groupBy(
        F.translate("three", LOWER + UPPER + DIGITS + SYMBOLS, kinds).alias("kinds"),
        F.translate(F.lower(F.substring("three", 2, 2)), DIGITS + SYMBOLS, "." * (10 + len(SYMBOLS))).alias("pair"),
    ).agg(F.sum("count").alias("n")).collect()
    pairs, changes = Counter(), Counter()
    for r in rows:
        pairs[r.pair] += r.n
        changes[r.kinds] += r.n
    letters = []
    for a in "." + LOWER:
        total = sum(pairs[a + b] for b in LOWER)
        letters += [0.0, *(math.log((1 - FREE_LETTERS) * (pairs[a + b] + 0.5) / (total + 13) + FREE_LETTERS / 26) for b in LOWER)]
    within = {"0": -math.log(10), "-": -math.log(len(SYMBOLS))}
    after = []
    for a in (x + y for x in KINDS for y in KINDS):
        total = sum(changes[a + b] for b in KINDS)
        after += [math.log((1 - 4 * LEAST_CHANGE) * (changes[a + b] + 1) / (total + 4) + LEAST_CHANGE) + within.get(b, 0.0) for b in KINDS]
    return Writing(tuple(letters), tuple(after))


def _numbers(values: tuple[float, ...]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")


def randomness(token: Column, writing: Writing) -> Column:
    """The battery for one token: struct of ``random`` (smallest p-value of
    the three tests of randomness, times three) and ``prose`` (p-value of the
    token under ordinary writing)."""
    next_letter, next_kind = _numbers(writing.letters), _numbers(writing.kinds)
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    # Padding is six characters at most; a ruler of '=' is none.
    body = F.regexp_replace(token, "={1,6}$", "")
    base = F.struct(
        alphabet.alias("alphabet"),
        F.length(alphabet).cast("double").alias("k"),
        F.filter(F.split(body, ""), lambda c: c != "").alias("chars"),
        F.length(F.regexp_replace(body, "[^0-9]", "")).alias("digits"),
        body.alias("body"),
    )

    # Each step below computes its values once for the next.
    def measured(b: Column) -> Column:
        return F.struct(
            F.size(b["chars"]).cast("double").alias("n"),
            b["k"].alias("k"),
            b["digits"].alias("digits"),
            F.aggregate(
                F.array_distinct(b["chars"]),
                F.lit(0.0),
                lambda a, c: a + F.pow(F.size(b["chars"]) - F.length(F.replace(b["body"], c, F.lit(""))), F.lit(2.0)),
            ).alias("same"),
            F.transform(b["chars"], lambda c: F.instr(b["alphabet"], c) - (b["k"] + 1) / 2).alias("values"),
            F.transform(b["chars"], lambda c: F.instr(F.lit(LOWER), F.lower(c))).alias("letters"),
            F.transform(
                b["chars"],
                lambda c: F.when(c.between("a", "z"), 0).when(c.between("A", "Z"), 1).when(c.between("0", "9"), 2).otherwise(3),
            ).alias("kinds"),
        )

    def summed(b: Column) -> Column:
        # Runs, and sums over neighbours, in one pass.
        start = F.struct(*[F.lit(x).alias(c) for c, x in
                           (("high", 0.0), ("turns", 0.0), ("power", 0.0), ("product", 0.0), ("last", 0.0))])
        sums = F.aggregate(
            b["values"],
            start,
            lambda a, v: F.struct(
                (a["high"] + F.when(v > 0, 1.0).otherwise(0.0)).alias("high"),
                (a["turns"] + F.when((a["last"] > 0) != (v > 0), 1.0).otherwise(0.0)).alias("turns"),
                (a["power"] + v * v).alias("power"),
                (a["product"] + a["last"] * v).alias("product"),
                v.alias("last"),
            ),
        )
        # The first two characters are given.
        written = F.aggregate(
            F.sequence(F.lit(2), F.size(b["letters"]) - 1),
            F.lit(0.0),
            lambda a, i: a
            + F.get(next_letter, F.get(b["letters"], i - 1) * 27 + F.get(b["letters"], i))
            + F.get(next_kind, F.get(b["kinds"], i - 2) * 16 + F.get(b["kinds"], i - 1) * 4 + F.get(b["kinds"], i)),
        )
        return F.struct(b["n"].alias("n"), b["k"].alias("k"), b["digits"].alias("digits"), b["same"].alias("same"), written.alias("written"),
                        # The first value is no turn.
                        (b["values"][0] > 0).cast("double").alias("first"), sums.alias("sums"))

    def scored(b: Column) -> Column:
        n, k, same, sums = b["n"], b["k"], b["same"], b["sums"]
        chi = (k / n * same - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        turns = sums["turns"] - b["first"] + 1
        mean = 2 * sums["high"] * (n - sums["high"]) / n + 1
        runs = (turns - mean) / F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(0.1)))
        serial = F.sqrt(n) * sums["product"] / F.greatest(sums["power"], F.lit(0.1))
        # Under prose, equal pairs are as frequent as its coincidence rate says, and digits are rare.
        equal = (same - n) / 2
        expected = PROSE_COINCIDENCE * n * (n - 1) / 2
        even = (expected - equal) / F.sqrt(expected + 0.004 * n * n * n / 4)
        share = b["digits"] / n
        # Chernoff's bound for the number of digits.
        excess = n * (
            share * F.log(F.greatest(share, F.lit(1e-9)) / PROSE_DIGITS)
            + (1 - share) * F.log(F.greatest(1 - share, F.lit(1e-9)) / (1 - PROSE_DIGITS))
        )
        digits = F.when(share > PROSE_DIGITS, F.exp(-excess)).otherwise(1.0)
        # Writing reaches a likelihood ratio of r in favour of random characters with a chance of 1/r at most. The
        # encoding was chosen to fit, so each counts as one try.
        ratio = F.least(len(ENCODINGS) * F.exp(b["written"] + (n - 2) * F.log(k)), F.lit(1.0))
        return F.struct(chi.alias("chi"), F.abs(runs).alias("runs"), F.abs(serial).alias("serial"),
                        even.alias("even"), digits.alias("digits"), ratio.alias("ratio"))

    def chances(z: Column) -> Column:
        random = 3 * F.least(_upper_tail(z["chi"]), 2 * _upper_tail(z["runs"]), 2 * _upper_tail(z["serial"]))
        prose = F.least(3 * F.least(_upper_tail(z["even"]), z["digits"], z["ratio"]), F.lit(1.0))
        return F.struct(random.alias("random"), prose.alias("prose"))

    return _once(_once(_once(_once(base, measured), summed), scored), chances)


def _length_class(n: Column) -> Column:
    return sum(((n >= edge).cast("int") for edge in LENGTH_CLASSES), F.lit(0))


def _levels(scanned: DataFrame) -> list[float]:
    """Per length class, the least ``-log p`` cell that is a discovery at the
    false-discovery rate. The driver gets one row per class."""
    tests = scanned.select(F.explode("tokens").alias("t")).select("t.class", "t.cell")
    bars = tests.groupBy("class", "cell").count()
    # Benjamini-Hochberg: the largest p with p <= rate * (tests at or below p) / tests.
    totals = bars.groupBy("class").agg(F.sum("count").alias("tests"), F.sort_array(F.collect_list(F.struct("cell", "count")), False).alias("bars"))
    state = "struct<seen:bigint,level:int>"
    level = F.aggregate(
        "bars",
        F.struct(F.lit(0).cast("long").alias("seen"), F.lit(LAST_CELL + 1).alias("level")).cast(state),
        lambda a, b: F.struct(
            (a["seen"] + b["count"]).alias("seen"),
            F.when(
                F.exp(-b["cell"] / F.lit(float(CELLS))) <= DISCOVERY_RATE * (a["seen"] + b["count"]) / F.col("tests"), b["cell"]
            ).otherwise(a["level"]).alias("level"),
        ).cast(state),
    )["level"]
    found = {r["class"]: r.level for r in totals.select("class", level.alias("level")).collect()}
    return [found.get(c, LAST_CELL + 1) for c in range(len(LENGTH_CLASSES) + 1)]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``known`` (spans of known formats)
    and ``spans`` (those and the tokens the randomness battery reports), each
    an array of (``start``, ``kind``, ``end``) in code points, end exclusive.

    A NULL text is empty and has no spans. Tokens inside a known span are not
    reported again. Repeated rows are scanned one by one; an empty table gives
    no rows; other columns are ignored.
    """
    text = whole_text(text_col)
    known = _known(text)
    writing = learn_writing(docs, text_col)
    # Spans of equal start keep the order of the formats above.
    rank = {"assign": 0, "access": 1, "hex": 2, "random": 3}
    order = F.create_map(*[F.lit(x) for kv in rank.items() for x in kv])
    cells = F.array().cast("array<struct<start:int,end:int,class:int,cell:int,passes:boolean>>")

    def judged(x: Column) -> Column:
        n = F.length(x["hit"])
        return _once(randomness(x["hit"], writing), lambda p: F.struct(
            x["at"].alias("start"),
            (x["at"] + n).alias("end"),
            _length_class(n).alias("class"),
            F.least(F.floor(-CELLS * F.log(F.greatest(p["prose"], F.lit(1e-60)))), F.lit(LAST_CELL)).cast("int").alias("cell"),
            (p["random"] >= REJECT_RANDOM).alias("passes"),
        ))

    tokens = F.when(text.rlike(TOKEN), F.transform(_spans(text, TOKEN), judged)).otherwise(cells)
    scanned = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.concat(*known.values()).alias("known"), tokens.alias("tokens")), "secrets"
    )
    levels = F.array(*[F.lit(x) for x in _levels(scanned)])
    fresh = F.filter(
        "tokens",
        lambda t: t["passes"]
        & (t["cell"] >= F.element_at(levels, t["class"] + 1))
        & ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
    )
    random = F.transform(fresh, lambda t: F.struct(t["start"].alias("start"), F.lit("random").alias("kind"), t["end"].alias("end")))

    def by_start(a: Column, b: Column) -> Column:
        x = F.struct(a["start"], order[a["kind"]])
        y = F.struct(b["start"], order[b["kind"]])
        return F.when(x < y, -1).when(x > y, 1).otherwise(0)

    return scanned.select(
        "doc_id",
        F.array_sort("known", by_start).alias("known"),
        F.array_sort(F.concat("known", random), by_start).alias("spans"),
    )
