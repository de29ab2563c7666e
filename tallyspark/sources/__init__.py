"""Readers and writers of the lakehouse layers."""

from tallyspark.sources.bronze import read_bronze, verify_schema
from tallyspark.sources.catalog import register_table, table_inventory
from tallyspark.sources.masters import read_master_csv
from tallyspark.sources.silver import read_silver
from tallyspark.sources.sinks import (
    export_json_records,
    overwrite_table,
    read_json_records,
    write_csv,
    write_parquet,
    write_partitioned,
)
from tallyspark.sources.tables import read_table

__all__ = [
    "export_json_records", "overwrite_table", "read_bronze", "read_json_records",
    "read_master_csv", "read_silver", "read_table", "register_table",
    "table_inventory", "verify_schema", "write_csv", "write_parquet",
    "write_partitioned",
]
