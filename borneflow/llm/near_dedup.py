"""Near-duplicate detection on five-word shingles with BagMinHash signatures.

Documents with equal words are one node. Signatures are cut into bands, and
nodes that share a band are candidates. First every node of a band is compared
with one hub; connected components over the verified links then leave few
nodes outside the main component of their band. Those are compared with
everything else in the band, in blocks, so no link between different texts is
lost and pairs that are connected already are never made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borneflow.llm.bag_minhash import signatures
from borneflow.llm.common import SPACE_RUN, free_names, stored, whole_text
from borneflow.llm.hashing import mix, shingle_hashes
from borneflow.operators.graph import connected_components
from borneflow.session import bounded_broadcast

WIDTH = 5
SIMILARITY = 0.8
# A pair at similarity 0.8 shares no band with a chance of 0.0002.
BANDS, ROWS = 16, 4
BLOCK = 2_000
CHUNK_BYTES = 4_000_000
_ODD = np.array([3, 5, 7, 11], dtype=np.uint64)


def words_digest(text_col: str = "text") -> Column:
    """Digest of a text's words in order."""
    return F.md5(F.btrim(F.regexp_replace(whole_text(text_col), SPACE_RUN, " "), F.lit(" ")))


def _chunks(texts: list[bytes]) -> Iterator[slice]:
    """Stretches of texts of bounded total length; a long text stands alone."""
    start = total = 0
    for i, t in enumerate(texts):
        if i > start and total + len(t) > CHUNK_BYTES:
            yield slice(start, i)
            start, total = i, 0
        total += len(t)
    if start < len(texts):
        yield slice(start, len(texts))


def _banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"]]
        for part in _chunks(texts):
            shingles, sizes = shingle_hashes(texts[part], WIDTH)
            values = signatures(shingles, sizes, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            keys = mix((mix(values.astype(np.uint64) + _ODD) * _ODD).sum(axis=2, dtype=np.uint64))
            bands = [k.view(np.int64) if n else None for k, n in zip(keys, sizes, strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "node": batch["node"].iloc[part], "bands": bands})


def _overlap(one: np.ndarray, many: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of one multiset of shingles with each of
    many, which lie end to end."""
    elements, counts = np.unique(one, return_counts=True)
    at = np.minimum(np.searchsorted(elements, many), len(elements) - 1)
    hit = elements[at] == many
    cell = np.repeat(np.arange(len(sizes)), sizes)[hit] * len(elements) + at[hit]
    pair, times = np.unique(cell, return_counts=True)
    shared = np.bincount(pair // len(elements), np.minimum(times, counts[pair % len(elements)]), len(sizes))
    return shared / (len(one) + sizes - shared)


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the pairs whose multisets of shingles are similar enough."""
    for batch in batches:
        left = [t.encode() for t in batch["src_text"]]
        right = [t.encode() for t in batch["dst_text"]]
        keep = []
        for a, b in zip(left, right, strict=True):
            shingles, sizes = shingle_hashes([a, b], WIDTH)
            keep.append(_overlap(shingles[: sizes[0]], shingles[sizes[0] :], sizes[1:])[0] >= SIMILARITY)
        yield batch.loc[np.array(keep, dtype=bool), ["src", "dst"]]


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the strays and the other nodes of one block. Of the links
    to one component a stray needs only one."""
    stock = rows[~rows["asks"]].reset_index(drop=True)
    shingles, sizes = shingle_hashes([t.encode() for t in stock["text"]], WIDTH)
    parts = np.split(shingles, np.cumsum(sizes)[:-1])
    component, node = stock["component"].to_numpy(), stock["node"].to_numpy()
    bands = np.array(stock["bands"].tolist(), dtype=np.int64).reshape(len(stock), BANDS)
    links = []
    for ask in rows[rows["asks"]].itertuples():
        same = bands == np.asarray(ask.bands)
        # A pair is compared in the first band that it shares.
        mine = np.flatnonzero((component != ask.component) & (same.argmax(axis=1) == ask.band) & same.any(axis=1))
        if not len(mine):
            continue
        own, _ = shingle_hashes([ask.text.encode()], WIDTH)
        similar = mine[_overlap(own, np.concatenate([parts[i] for i in mine]), sizes[mine]) >= SIMILARITY]
        _, first = np.unique(component[similar], return_index=True)
        links += [(ask.node, node[i]) for i in similar[first]]
    return pd.DataFrame(links, columns=["src", "dst"])


def _texts(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The text of each node, read from the document that stands for it."""
    own_id, own_node = free_names(docs, "_id", "_node")
    wanted = bounded_broadcast(nodes.select(F.col("doc_id").alias(own_id), F.col("node").alias(own_node)))
    found = docs.join(wanted, F.col(id_col).eqNullSafe(F.col(own_id))).where(words_digest(text_col) == F.col(own_node))
    return found.select(F.col(own_node).alias("node"), F.col(text_col).alias("text")).dropDuplicates(["node"])


def _stray_links(shared: DataFrame, labels: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that the hubs missed: in each band, nodes outside its largest
    component against all nodes of other components."""
    member = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    key = ["band", "key"]
    parts = member.groupBy(*key, "component").count()
    main = (
        parts.groupBy(*key)
        .agg(F.max(F.struct("count", "component")).alias("m"), F.sum("count").alias("n"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1")
        .select(*key, F.col("m.component").alias("main"), "n", (F.col("n") - F.col("m.count")).alias("strays"))
    )
    opened = member.join(main, key)
    # A band is compared in blocks of strays by blocks of all its nodes.
    deep = F.ceil(F.col("strays") / BLOCK).cast("int")
    wide = F.ceil(F.col("n") / BLOCK).cast("int")
    spread = F.xxhash64("node")
    kept = [*key, "node", "component"]
    every_row, every_column = (F.explode(F.sequence(F.lit(0), n - 1)) for n in (deep, wide))
    asks = opened.where("component != main").select(
        *kept, F.lit(True).alias("asks"), F.pmod(spread, deep).cast("int").alias("row"), every_column.alias("column")
    )
    stock = opened.select(
        *kept, F.lit(False).alias("asks"), every_row.alias("row"), F.pmod(spread, wide).cast("int").alias("column")
    )
    rows = asks.unionByName(stock).join(nodes.select("node", "bands"), "node").join(texts, "node")
    return rows.groupBy(*key, "row", "column").applyInPandas(_block_links, "src string, dst string")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (smallest id of its
    near-duplicate group), ``class_size``, ``kept`` (whether it stands for
    its group) and ``words_md5``.

    Two documents are linked when the weighted Jaccard similarity of their
    multisets of five-word shingles is at least 0.8; groups are the connected
    components. A text of one to four words is one shingle. NULL and empty
    texts are never near duplicates: each is kept, in a class of its own. A
    NULL id counts as the smallest. Rows that repeat id and words share their
    verdict; an empty table gives no rows; other columns are ignored.
    """
    doc_id = F.col(id_col).cast("long").alias("doc_id")
    rows = stored(
        docs.select(doc_id, words_digest(text_col).alias("node"), F.col(text_col).alias("text")).mapInPandas(
            _banded, "doc_id long, node string, bands array<long>"
        ),
        "bands",
    )
    full = rows.where("bands is not null")
    nodes = stored(
        full.groupBy("node").agg(F.min(F.struct("doc_id", "bands")).alias("s"), F.count(F.lit(1)).alias("copies")).select("node", "s.*", "copies"),
        "nodes",
    )
    key = ["band", "key"]
    members = nodes.select("node", "doc_id", F.posexplode("bands").alias(*key))
    hubs = members.groupBy(*key).agg(F.min(F.struct("doc_id", "node")).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(members.join(hubs.select(*key, F.col("hub.node").alias("hub")), key).drop("doc_id"), "shared-bands")
    pairs = shared.where("node != hub").select(F.col("hub").alias("src"), F.col("node").alias("dst")).distinct()
    texts = stored(_texts(docs, nodes.join(shared.select("node").distinct(), "node", "left_semi"), id_col, text_col), "texts")
    both = pairs.join(texts.select(F.col("node").alias("src"), F.col("text").alias("src_text")), "src").join(
        texts.select(F.col("node").alias("dst"), F.col("text").alias("dst_text")), "dst"
    )
    links = stored(both.select("src", "dst", "src_text", "dst_text").mapInPandas(_verified, "src string, dst string"), "links")
    labels = stored(connected_components(links), "components")
    more = stored(_stray_links(shared, labels, nodes, texts), "stray-links")
    if not more.isEmpty():
        labels = stored(connected_components(links.unionByName(more)), "all-components")
    grouped = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("first"), F.sum("copies").alias("class_size"))
    of_node = grouped.select("node", "component").join(classes, "component").drop("component")
    alone = F.col("first").isNull()
    return rows.join(of_node, "node", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("node") == F.col("first.node")))).alias("kept"),
        F.col("node").alias("words_md5"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns."""
    own_id, own_node = free_names(docs, "_id", "_node")
    gone = near_duplicates(docs, id_col, text_col).where(~F.col("kept"))
    gone = stored(gone.select(F.col("doc_id").alias(own_id), F.col("words_md5").alias(own_node)).distinct(), "near-duplicates")
    same = F.col(id_col).eqNullSafe(F.col(own_id)) & (words_digest(text_col) == F.col(own_node))
    return docs.join(bounded_broadcast(gone), same, "left_anti")
