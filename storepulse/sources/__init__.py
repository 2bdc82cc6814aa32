"""Sources and sinks: Parquet table scans, typed CSV, and JDBC output."""

from storepulse.sources.tables import Tables, read_table, scan_table

__all__ = ["Tables", "read_table", "scan_table"]
