"""Readers for the feeds: delimited text, Parquet, delivery folders, JDBC."""

from borneflow.sources.files import (
    read_table,
    scan_csv,
    scan_csv_comma,
    scan_csv_semicolon,
    scan_delivery_folder,
    scan_parquet,
)

__all__ = [
    "read_table",
    "scan_csv",
    "scan_csv_comma",
    "scan_csv_semicolon",
    "scan_delivery_folder",
    "scan_parquet",
]
