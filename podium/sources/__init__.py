"""Declared schemas, source readers and the Parquet table store."""

from podium.sources.schemas import FEATURE_COLUMNS, SOURCE_DDL, SOURCE_TABLES
from podium.sources.store import TableStore, conform
from podium.sources.tables import SchemaMismatch, SourceTables, read_csv

__all__ = [
    "FEATURE_COLUMNS",
    "SOURCE_DDL",
    "SOURCE_TABLES",
    "SchemaMismatch",
    "SourceTables",
    "TableStore",
    "conform",
    "read_csv",
]
