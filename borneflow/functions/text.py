"""Text normalisation expressions.

Every function here returns a Spark ``Column`` built only from built-in
expressions, so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from borneflow.functions.common import ColumnLike, col_of

# Code point ranges whose characters may carry accents: Latin-1 supplement,
# Latin extended A/B, IPA, Greek, Cyrillic and Latin extended additional.
_ACCENT_RANGES = ((0x00C0, 0x0250), (0x0370, 0x0530), (0x1E00, 0x1F00))


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Pairs (accented, base) for every character whose canonical
    decomposition is one base character followed by combining marks.

    The table is derived from the Unicode database, so it covers every such
    character in the ranges above rather than a hand-written list.
    """
    src, dst = [], []
    for lo, hi in _ACCENT_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            base = "".join(x for x in decomposed if not unicodedata.combining(x))
            if base != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


# White space characters removed from the edges of text: space, tab, line
# feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_edges(c: ColumnLike) -> Column:
    """Remove leading and trailing white space (any kind, not only blanks)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def squish(c: ColumnLike) -> Column:
    """Trim the text and turn each inner run of white space into one space."""
    return F.trim(F.regexp_replace(col_of(c), r"\s+", " "))


def is_blank(c: ColumnLike) -> Column:
    """True when the text is empty or only white space; NULL stays NULL."""
    return strip_edges(c) == F.lit("")


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def remove_accents(c: ColumnLike) -> Column:
    """Drop diacritics: map precomposed letters to their base letter, then
    delete any combining mark left in decomposed text."""
    src, dst = accent_table()
    return F.regexp_replace(F.translate(col_of(c), src, dst), r"\p{M}+", "")


def operator_key(c: ColumnLike = "nom_operateur") -> Column:
    """Operator grouping key: trimmed, inner spaces collapsed, lower case.

    NULL or blank names give NULL. Accents are kept.
    """
    return empty_to_null(F.lower(squish(c)))


def name_key(c: ColumnLike = "consolidated_commune") -> Column:
    """Commune name key: accents removed, lower case, trimmed, inner spaces
    collapsed. NULL or blank names give NULL."""
    return empty_to_null(squish(F.lower(remove_accents(c))))


def is_placeholder_id(c: ColumnLike = "id_pdc_itinerance") -> Column:
    """True for the 'Non concerné' placeholder id, in any case."""
    return F.lower(col_of(c)) == F.lit("non concerné")


def usable_point_id(c: ColumnLike = "id_pdc_itinerance") -> Column:
    """True when the charging-point id is present and not the placeholder."""
    c = col_of(c)
    return c.isNotNull() & ~is_placeholder_id(c)
