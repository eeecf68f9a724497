"""Mixing sources to target weights with hash-threshold histograms.

Each source gets a target number of words. Whole passes over the source cover
most of it; the rest comes from the documents whose hash lies under a
threshold. The threshold is found from histograms of words by source and hash
bucket: the bucket in which the budget runs out is split again, and only its
documents are read for the next histogram. Nothing is sorted, and a document's
share depends on its own hash alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borneflow.llm.common import shuffle_tasks, stored, word_count

LEVEL_BITS = 12
LEVELS = 4
WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2


def _ranked(totals: DataFrame) -> DataFrame:
    """Number the sources from 0 in code-point order, NULL last, without
    sorting them in one task: order them over tasks, then add what the tasks
    before hold."""
    order = [F.col("source").isNull(), F.col("source")]
    spread = stored(
        totals.repartitionByRange(shuffle_tasks(totals.sparkSession), *order).withColumn("task", F.spark_partition_id()),
        "sources",
    )
    before = spread.groupBy("task").count().select(
        "task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("task").orderBy(*order)) - 1
    return spread.withColumn("place", place).join(F.broadcast(before), "task").select(
        "source", "source_size", (F.col("place") + F.col("before")).alias("rank")
    )


def source_targets(
    totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = BUDGET_SHARE, most: float = MAX_REPEATS
) -> DataFrame:
    """Add ``target`` to (``source``, ``source_size``): ``share`` of all words
    split by weight, where a source stops at ``most`` times its size and the
    excess goes to the others by weight. Weights repeat over the sources in
    code-point order."""
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = stored(_ranked(totals).withColumn("weight", weight), "source-weights")
    cap = F.col("source_size") * F.lit(float(most))
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        x = ranked.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(full, cap)).alias("capped"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
            F.count(F.when(full, 1)).alias("n"),
        ).first()
        if x.n == capped or not x.open:
            break
        capped, level = x.n, (share * x["size"] - (x.capped or 0.0)) / x.open
    return ranked.withColumn("target", F.least(cap, F.col("weight") * level)).drop("weight", "rank")


def _thresholds(sizes: DataFrame, extra: DataFrame) -> DataFrame:
    """Per source the hash below which documents sum up to ``extra`` words.
    ``cut`` counts in units of the finest buckets."""
    found = extra.select("source", F.lit(0).cast("long").alias("cut"), F.col("extra").alias("left"))
    for level in range(LEVELS):
        width = 1 << (LEVEL_BITS * (LEVELS - 1 - level))
        inside = sizes.where(F.col("size") > 0).join(found, sizes.source.eqNullSafe(found.source)).drop(found.source)
        if level:
            inside = inside.where(F.floor(F.col("hash") / (width << LEVEL_BITS)) == F.floor(F.col("cut") / (width << LEVEL_BITS)))
        bars = inside.groupBy("source", F.floor(F.col("hash") / width).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("left").alias("left"), F.count(F.lit(1)).alias("docs")
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        # The first bucket that the budget does not cover whole.
        over = bars.withColumn("upto", upto).where(F.col("upto") > F.col("left")).groupBy("source").agg(
            F.min_by(F.struct("bucket", "words", "upto", "left", "docs"), "bucket").alias("b")
        )
        found = stored(
            over.select(
                "source",
                (F.col("b.bucket") * width).cast("long").alias("cut"),
                (F.col("b.left") - F.col("b.upto") + F.col("b.words")).alias("left"),
                F.col("b.words").alias("words"),
                F.col("b.docs").alias("docs"),
                F.lit(width).cast("long").alias("width"),
            ),
            f"cuts-{level}",
        )
        if found.where(F.col("docs") > 1).isEmpty():
            break
        if level < LEVELS - 1:
            found = found.select("source", "cut", "left")
    # The last bucket goes in when that comes nearer to the budget.
    nearer = F.when(F.col("left") * 2 > F.col("words"), F.col("width")).otherwise(0)
    return found.select("source", (F.col("cut") + nearer).alias("cut"))


def _hash(seed: int, doc_id: Column, text: Column) -> Column:
    spread = F.xxhash64(F.lit(seed), doc_id, text)
    return F.shiftrightunsigned(spread, 64 - LEVEL_BITS * LEVELS)


def _sizes(docs: DataFrame, seed: int, id_col: str, text_col: str) -> DataFrame:
    return stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            "source",
            word_count(text_col).alias("size"),
            _hash(seed, F.col(id_col), F.col(text_col)).alias("hash"),
        ),
        "sizes",
    )


def mix_plan(sizes: DataFrame) -> DataFrame:
    """Per source: its size, target, whole passes and the hash threshold
    under which a document gets one more pass."""
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("long"))
    extra = targets.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("extra"))
    cuts = _thresholds(sizes, extra.where(F.col("extra") > 0))
    return targets.join(cuts, targets.source.eqNullSafe(cuts.source), "left").drop(cuts.source)


def _copies(plan: DataFrame, hashed: Column) -> Column:
    """How often the plan takes a document."""
    return plan["passes"] + F.when(hashed < plan["cut"], 1).otherwise(0)


def mix_sources(docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from its source) and ``taken`` (words the mix
    takes from it, repeats counted; a multiple of ``size``).

    A NULL text has no words. NULL is a source of its own, ranked last. Rows
    that repeat id and text are taken or left together. An empty table gives
    no rows; other columns are ignored.
    """
    sizes = _sizes(docs, seed, id_col, text_col)
    plan = mix_plan(sizes)
    return sizes.join(plan, sizes.source.eqNullSafe(plan.source)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_copies(plan, sizes["hash"]) * F.col("size")).cast("long").alias("taken"),
    )


def take_mix(docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: every document as often as ``mix_sources`` takes it,
    with its own columns. Only the plan, one row per source, is joined."""
    plan = mix_plan(_sizes(docs, seed, id_col, text_col)).select("source", "passes", "cut")
    copies = _copies(plan, _hash(seed, docs[id_col], docs[text_col])).cast("int")
    taken = docs.join(plan, docs["source"].eqNullSafe(plan["source"])).where(copies > 0)
    columns = [docs[c].alias(f"_{i}") for i, c in enumerate(docs.columns)]
    repeated = taken.select(*columns, F.explode(F.sequence(F.lit(1), copies)))
    return repeated.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)])
