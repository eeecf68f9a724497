"""File sources: delimited text, Parquet trees and folders of delivery files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borneflow.schemas import CHANGE_FILE_SCHEMA

# Timestamps in delivery files: ISO text with an optional fraction and offset.
DELIVERY_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    schema: T.StructType | str | None = None,
    infer_types: bool = False,
    multi_line: bool = True,
    **options: str,
) -> DataFrame:
    """Read delimited text with a header.

    Fields may be quoted with '"' (inner quotes doubled) and may hold line
    breaks. ``path`` is a file, a folder of files or a list of either. Give a
    ``schema`` to skip the inference pass; ``infer_types`` asks the reader to
    infer column types from the data instead. ``multi_line=False`` lets Spark
    split large files across tasks when no field holds a line break.
    Malformed rows are kept, padded with NULL (permissive mode).
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_csv_comma(spark: SparkSession, path, schema=None, infer_types: bool = False, **options) -> DataFrame:
    """Comma-separated feed (the national file)."""
    return scan_csv(spark, path, ",", schema, infer_types, **options)


def scan_csv_semicolon(spark: SparkSession, path, schema=None, infer_types: bool = False, **options) -> DataFrame:
    """Semicolon-separated feed (the Paris file)."""
    return scan_csv(spark, path, ";", schema, infer_types, **options)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet tree; ``year=/month=/day=`` folder names come back as
    partition columns after the data columns. Raises when the path is missing.

    Passing the ``schema`` keeps types stable when a partition column is
    always NULL or the dataset is empty.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_delivery_folder(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = CHANGE_FILE_SCHEMA,
    timestamp_format: str = DELIVERY_TIMESTAMP_FORMAT,
) -> DataFrame:
    """All change files of a folder as one table, with ``delivery_file``
    naming the file each row came from. Files added later are picked up by
    the next read."""
    raw = scan_csv(spark, folder, ",", schema, timestampFormat=timestamp_format)
    return raw.withColumn("delivery_file", F.col("_metadata.file_name"))
