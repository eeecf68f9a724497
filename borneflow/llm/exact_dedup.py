"""Exact deduplication by a tree merge of digest runs.

Every document becomes a run entry (digest, smallest id, count) at one leaf of
a tree. In each round the nodes whose numbers differ in one digit exchange
their runs, and a node keeps the entries whose digest carries its own digit.
After the last round each node holds one slice of all digests, fully merged.
A round brings at most ``FAN_IN`` entries of one digest together, so a text
copied billions of times never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borneflow.llm.common import SPACE_RUN, free_names, shuffle_tasks, stored, whole_text
from borneflow.session import bounded_broadcast

FAN_IN = 8
KEY = ["digest", "n_chars"]


def _normalised(text_col: str):
    return F.regexp_replace(whole_text(text_col), SPACE_RUN, " ")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents with the digest of their normalised text and, as a check
    on the digest, its length."""
    text = _normalised(text_col)
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.length(text).alias("n_chars"),
    )


def merge_runs(entries: DataFrame, leaves: int) -> DataFrame:
    """Merge run entries (``digest``, ``n_chars``, ``row``, ``first``,
    ``copies``) over a tree with ``leaves`` leaves, a power of ``FAN_IN``."""
    own = F.pmod(F.xxhash64("row"), F.lit(leaves))
    runs = entries.select(own.alias("node"), *KEY, "first", "copies")
    step = 1
    while step < leaves:
        held = F.floor(F.col("node") / step) % FAN_IN
        wanted = F.floor(F.pmod(F.xxhash64("digest"), F.lit(leaves)) / step) % FAN_IN
        runs = (
            runs.withColumn("node", F.col("node") + (wanted - held) * step)
            .groupBy("node", *KEY)
            .agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
        )
        step *= FAN_IN
    return runs.drop("node")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (id of the row that stays
    for its text), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII whitespace
    becomes one space; NULL counts as empty text. The smallest id stays, a
    NULL id only when no copy has one; of rows that share id and text exactly
    one stays. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = stored(
        _keyed(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "digests"
    )
    leaves = FAN_IN
    while leaves < shuffle_tasks(spark):
        leaves *= FAN_IN
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    merged = merge_runs(rows.select(*KEY, "row", first.alias("first"), F.lit(1).cast("long").alias("copies")), leaves)
    return rows.join(merged, KEY).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``exact_duplicates`` keeps, with all their columns."""
    own_id, own_sha = free_names(docs, "_id", "_sha")
    found = stored(exact_duplicates(docs, id_col, text_col), "exact-duplicates")
    keys = F.col("doc_id").alias(own_id), F.col("text_sha256").alias(own_sha)
    gone = found.where(~F.col("kept")).select(*keys).distinct()
    same = (F.col(id_col).eqNullSafe(F.col(own_id))) & (F.sha2(_normalised(text_col), 256) == F.col(own_sha))
    kept = docs.join(bounded_broadcast(gone), same, "left_anti")
    # A kept row may have a twin with its own id and text; the join above took both.
    twins = found.where(F.col("kept")).select(*keys)
    twins = stored(twins.join(gone, (twins[own_id].eqNullSafe(gone[own_id])) & (twins[own_sha] == gone[own_sha]), "left_semi"), "twins")
    if twins.isEmpty():
        return kept
    one_each = docs.join(bounded_broadcast(twins), same).dropDuplicates([own_id, own_sha]).drop(own_id, own_sha)
    return kept.unionByName(one_each)
