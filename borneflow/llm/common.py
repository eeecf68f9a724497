"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borneflow.session import work_path

# ASCII whitespace, as bytes.split() without arguments sees it.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(name: str = "text") -> Column:
    """The text column with NULL counted as empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def word_count(name: str = "text") -> Column:
    """Number of whitespace-separated words, as a long; 0 for NULL."""
    return F.regexp_count(whole_text(name), F.lit(WORD)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder
    and return a DataFrame that reads it."""
    spark: SparkSession = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_arrays(df: DataFrame, array: str, max_items: int = 5_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only if its rows and the items of their
    arrays number at most ``max_items``; otherwise the join shuffles."""
    items = df.agg(F.sum(F.size(array) + 1)).first()[0] or 0
    return F.broadcast(df) if items <= max_items else df


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores added until no column of ``df`` has them."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def text_slices(texts: list[bytes] | list[str], size: int = 2_000_000) -> Iterator[slice]:
    """Stretches of texts of bounded total length; a longer text stands alone."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > size:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
