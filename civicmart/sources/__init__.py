"""Readers and writers: raw tables, yearly CSV exports, Parquet tables and JDBC."""

from civicmart.sources.raw import RawTables, table_path
from civicmart.sources.store import TableStore

__all__ = ["RawTables", "TableStore", "table_path"]
