"""Readers: Parquet tables, delimited and JSON files, Avro, JDBC, paged REST answers and topics."""

from lakeshore.sources.files import (
    from_rows, read_avro, read_csv, read_json, read_parquet, read_partitioned, read_staged,
    read_table,
)

__all__ = [
    "from_rows", "read_avro", "read_csv", "read_json", "read_parquet", "read_partitioned",
    "read_staged", "read_table",
]
