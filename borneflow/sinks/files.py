"""File sinks: partitioned Parquet datasets, catalog tables and CSV exports.

Every writer replaces its target. Before a partitioned write, rows are
rebalanced by the partition keys: each output folder gets one file per shuffle
partition that holds its rows, and adaptive execution splits a partition that
grows beyond its target size. A hot key (such as the run date that every
undated row gets) is thus written by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from borneflow.schemas import PARTITION_KEYS


def _clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *keys) if keys else df


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = tuple(PARTITION_KEYS),
    compression: str = "snappy",
) -> str:
    """Replace the dataset at ``path`` with ``df``, one folder per key value
    (NULL keys go to the default partition folder). Earlier content of the
    path is removed by the overwrite, so no old partition survives."""
    (
        _clustered(df, keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", compression)
        .partitionBy(*keys)
        .parquet(path)
    )
    return path


def replace_partitions(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = tuple(PARTITION_KEYS),
    compression: str = "snappy",
) -> str:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for;
    every other partition folder is left untouched."""
    (
        _clustered(df, keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*keys)
        .parquet(path)
    )
    return path


def write_catalog_table(
    df: DataFrame,
    name: str,
    path: str,
    keys: Sequence[str] = tuple(PARTITION_KEYS),
    observation: Observation | None = None,
) -> str:
    """Replace the external Parquet table ``name`` stored at ``path``,
    partitioned by ``keys``, and register it in the session catalog. An
    ``observation`` gets the number of rows written as ``n_rows``."""
    rows = _clustered(df, keys)
    if observation is not None:
        # Behind the shuffle, where a task that runs again isn't counted twice.
        rows = rows.observe(observation, F.count(F.lit(1)).alias("n_rows"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .format("parquet")
        .partitionBy(*keys)
        .option("path", path)
        .saveAsTable(name)
    )
    return name


def write_csv_folders(df: DataFrame, path: str, key: str, sep: str = ",", grouped: bool = False) -> str:
    """Replace ``path`` with comma-separated files that have a header, one
    folder ``<key>=<value>`` per key value. Fields holding the separator, a
    quote or a line break are quoted, inner quotes doubled, and edge spaces
    are written as they are. Rows that are already ``grouped`` by the key over
    the tasks are written without another shuffle."""
    (
        _clustered(df, [] if grouped else [key])
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("partitionOverwriteMode", "static")
        .partitionBy(key)
        .csv(path)
    )
    return path
