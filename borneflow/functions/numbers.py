"""Reading numbers and flags out of delivered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borneflow.functions.common import ColumnLike
from borneflow.functions.text import strip_edges

# Plain decimal text: optional sign, digits with an optional fraction, or a
# bare fraction, optional exponent. Excludes 'NaN', 'Infinity' and suffixes.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Integer text with an optional fraction that is truncated toward zero.
INTEGER_TEXT = r"^[+-]?\d+(\.\d*)?$"
DIGITS = r"^\d+$"

# Boolean spellings accepted when casting text to boolean.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")
# The narrower spellings used for connector and payment flags of the feed.
FLAG_TRUE = ("true", "1")
FLAG_FALSE = ("false", "0")


def decimal_from_text(c: ColumnLike, comma_decimal: bool = False) -> Column:
    """Double from trimmed decimal text; NULL otherwise ('7,4' stays NULL
    unless ``comma_decimal``)."""
    text = strip_edges(c)
    if comma_decimal:
        text = F.translate(text, ",", ".")
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def integer_from_text(c: ColumnLike, target: str = "int") -> Column:
    """Integer from trimmed integer or decimal text truncated toward zero;
    NULL when not a number or out of the target range."""
    text = strip_edges(c)
    whole = F.regexp_extract(text, r"^([+-]?\d+)", 1)
    return F.when(text.rlike(INTEGER_TEXT), whole.try_cast(target))


def digits_to_int(c: ColumnLike) -> Column:
    """Integer from trimmed text made only of digits; NULL otherwise."""
    text = strip_edges(c)
    return F.when(text.rlike(DIGITS), text.try_cast("int"))


def boolean_from_text(
    c: ColumnLike, true_words=TRUE_WORDS, false_words=FALSE_WORDS
) -> Column:
    """Boolean from trimmed text in any case; NULL for other spellings."""
    word = F.lower(strip_edges(c))
    return (
        F.when(word.isin(*true_words), F.lit(True))
        .when(word.isin(*false_words), F.lit(False))
    )


def flag_is_true(c: ColumnLike) -> Column:
    """True when the trimmed flag text is 'true' or '1' in any case, else False."""
    return F.coalesce(F.lower(strip_edges(c)).isin(*FLAG_TRUE), F.lit(False))


def power_kw(c: ColumnLike = "puissance_nominale", positive: bool = True) -> Column:
    """Nominal power as a number: trimmed, ',' read as '.', no unit change.

    With ``positive`` the value must be above 0, otherwise NULL.
    """
    value = decimal_from_text(c, comma_decimal=True)
    return F.when(value > 0, value) if positive else value


def installed_kw(c: ColumnLike = "puissance_nominale") -> Column:
    """Nominal power in kW: as ``power_kw``, and values from 1000 up are read
    as watts. NULL unless finite and above 0."""
    value = power_kw(c)
    value = F.when(value < float("inf"), value)
    return F.when(value >= 1000, value / 1000.0).otherwise(value)


def text_to_type(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``c`` from ``source`` to ``target``, giving NULL for unreadable
    values instead of failing, whatever the session's ANSI setting."""
    if source == target:
        return c
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(source, T.StringType):
        if isinstance(target, integral):
            return integer_from_text(c, target.simpleString())
        if isinstance(target, (T.DoubleType, T.FloatType)):
            return decimal_from_text(c).cast(target)
        if isinstance(target, T.DecimalType):
            return F.when(strip_edges(c).rlike(DECIMAL_TEXT), strip_edges(c).try_cast(target))
        if isinstance(target, T.BooleanType):
            return boolean_from_text(c)
        return c.try_cast(target)
    if isinstance(source, (T.DateType, T.TimestampType, T.TimestampNTZType)) and not isinstance(
        target, (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)
    ):
        # A date has no numeric or boolean reading: go through its text.
        return text_to_type(c.cast("string"), T.StringType(), target)
    return c.try_cast(target)
