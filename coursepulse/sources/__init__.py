"""Sources and sinks: typed table reads, CSV and workbook ingest, writers."""

from coursepulse.sources.tables import read_table, read_tables, table_path

__all__ = ["read_table", "read_tables", "table_path"]
