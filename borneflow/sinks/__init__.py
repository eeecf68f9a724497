"""Writers: partitioned Parquet, catalog tables, CSV exports and JDBC."""

from borneflow.sinks.files import (
    replace_partitions,
    write_catalog_table,
    write_csv_folders,
    write_partitioned_parquet,
)

__all__ = [
    "replace_partitions",
    "write_catalog_table",
    "write_csv_folders",
    "write_partitioned_parquet",
]
