"""Declared schemas, scans of the raw sources and writers of the published tables."""

from podium.sources.schemas import ENTRIES, ENTRY_COLUMNS, SOURCES
from podium.sources.sinks import (
    publish,
    read_table,
    replace_partitions,
    save_bucketed_table,
    write_parquet_overwrite,
)
from podium.sources.tables import SourceTables, scan_csv, scan_csv_shards, scan_parquet

__all__ = [
    "ENTRIES", "ENTRY_COLUMNS", "SOURCES", "SourceTables", "publish", "read_table", "replace_partitions",
    "save_bucketed_table", "scan_csv", "scan_csv_shards", "scan_parquet",
    "write_parquet_overwrite",
]
