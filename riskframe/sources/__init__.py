"""Schemas, typed scans, ticket ingestion and idempotent sinks."""

from riskframe.sources.tables import Tables, read_table, scan_snapshot, table_path

__all__ = ["Tables", "read_table", "scan_snapshot", "table_path"]
