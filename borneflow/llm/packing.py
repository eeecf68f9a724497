"""Packing documents into padded batches with optimal length buckets.

Batches pad every document to the upper bound of its length bucket. A dynamic
program over the exact histogram of all document lengths chooses the bounds that
waste the fewest padding tokens; inside a bucket, as many documents form a
batch as its token budget holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borneflow.llm.common import stored, word_count

BUCKETS = 16
TOKEN_BUDGET = 65_536
ROWS_PER_SHARD = 50_000


def _one_more_bucket(lengths: list[int], docs: list[int], best: list[int]) -> tuple[list[int], np.ndarray]:
    """Least padded tokens of the first j lengths with one bucket more than in
    ``best``, and where that last bucket starts.

    A bucket over lengths i..j pads ``docs[j] - docs[i]`` documents to the
    longest of them. For every start that is a line in the bound; bounds only
    grow, so the lowest line is found by moving along their lower hull."""
    hull: list[int] = []
    at = 0
    found, starts = [0], np.zeros(len(lengths) + 1, dtype=np.int32)
    for j, bound in enumerate(lengths, start=1):
        new = j - 1
        while len(hull) >= at + 2:
            one, two = hull[-2:]
            # The middle line is nowhere lowest.
            if (best[new] - best[one]) * (docs[two] - docs[one]) > (best[two] - best[one]) * (docs[new] - docs[one]):
                break
            hull.pop()
        hull.append(new)
        while at + 1 < len(hull) and best[hull[at + 1]] - docs[hull[at + 1]] * bound <= best[hull[at]] - docs[hull[at]] * bound:
            at += 1
        starts[j] = hull[at]
        found.append(best[hull[at]] + (docs[j] - docs[hull[at]]) * bound)
    return found, starts


def optimal_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets that minimise the
    padding ``sum(count * (bound - length))``. ``lengths`` is ascending, and
    every bound is one of them."""
    sizes = [int(n) for n in lengths]
    docs = [0, *(int(n) for n in np.cumsum(counts, dtype=np.int64))]
    # With one bucket everything is padded to the longest length so far.
    best = [0, *(n * d for n, d in zip(sizes, docs[1:], strict=True))]
    layers = []
    for _ in range(min(buckets, len(sizes)) - 1):
        best, starts = _one_more_bucket(sizes, docs, best)
        layers.append(starts)
    bounds, j = [], len(sizes)
    for starts in reversed(layers):
        bounds.append(sizes[j - 1])
        j = int(starts[j])
        if not j:
            break
    if j:
        bounds.append(sizes[j - 1])
    return bounds[::-1]


def length_buckets(lengths: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """The optimal bucket bounds for the ``n_tokens`` of all rows. The driver
    gets the number of documents of each length. Lengths are few: T tokens
    hold at most the square root of 2T different ones."""
    cells = lengths.groupBy("n_tokens").count().toPandas().sort_values("n_tokens")
    return optimal_bounds(cells["n_tokens"].to_numpy(), cells["count"].to_numpy(), buckets) if len(cells) else []


def pack_documents(
    docs: DataFrame,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens`` (words), ``bucket`` and
    ``padded_to`` (its bucket's number and bound), ``batch`` (number of its
    batch within the bucket) and ``slot`` (place within the batch).

    ``padded_to`` times the documents of a batch stays within
    ``token_budget``; a document longer than the budget is a batch of its own.
    Every batch of a bucket but the last is full. NULL and empty texts have
    length 0. Repeated rows are packed one by one. An empty table gives no
    rows; other columns are ignored.
    """
    lengths = stored(docs.select(F.col(id_col).alias("doc_id"), word_count(text_col).alias("n_tokens")), "lengths")
    bounds = length_buckets(lengths, buckets) or [0]
    upper = F.array(*[F.lit(b).cast("long") for b in bounds])
    bucket = F.size(F.filter(upper, lambda b: b < F.col("n_tokens")))
    # Number the documents of a bucket in shards, then add what the shards before hold:
    # one bucket may hold most of the corpus.
    shards = lengths.count() // ROWS_PER_SHARD + 1
    placed = lengths.select(
        "doc_id", "n_tokens", bucket.alias("bucket"), F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(shards)).alias("shard")
    )
    placed = stored(placed, "shards")
    held = placed.groupBy("bucket", "shard").count()
    before = F.sum("count").over(Window.partitionBy("bucket").orderBy("shard")) - F.col("count")
    place = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("doc_id", "n_tokens")) - 1
    padded = F.element_at(upper, F.col("bucket") + 1)
    room = F.greatest(F.floor(F.lit(token_budget) / F.greatest("padded_to", F.lit(1))), F.lit(1))
    return (
        placed.withColumn("place", place)
        .join(held.select("bucket", "shard", before.alias("before")), ["bucket", "shard"])
        .select("doc_id", "n_tokens", "bucket", padded.alias("padded_to"), (F.col("place") + F.col("before")).alias("at"))
        .select(
            "doc_id",
            "n_tokens",
            "bucket",
            "padded_to",
            F.floor(F.col("at") / room).alias("batch"),
            (F.col("at") % room).alias("slot"),
        )
    )
