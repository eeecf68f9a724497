"""Helpers that read settings from the caller's session.

The library never changes the session's configuration. Scratch output lives
under the shared folder the cluster names in ``spark.checkpoint.dir``; a
folder is set only when the session has none (a local test session).
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Reference tables broadcast to every task must stay below this many rows.
DEFAULT_BROADCAST_ROWS = 200_000


def is_local(spark: SparkSession) -> bool:
    """True when the session runs in one local process."""
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    On a cluster it must be named by ``spark.checkpoint.dir`` (a folder every
    executor can reach); only a session whose processes all run on this machine
    gets a fresh local folder without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running borneflow jobs")
    local = tempfile.mkdtemp(prefix="borneflow-checkpoints-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The folder is not created; writers create it. Each call returns a path no
    earlier call returned, so lazily evaluated results stay readable.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/borneflow-work/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most
    ``max_rows`` rows; otherwise return it unchanged so the join shuffles.

    The check reads at most ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.info("not broadcasting: more than %d rows", max_rows)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return a DataFrame
    read from it, cutting the lineage.

    The rows are cached while the checkpoint is taken, so they are computed
    once instead of once for the count and once for the checkpoint write.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
