"""Readers: tables, watched folders, message logs, JDBC and sockets."""

from logflow.sources.tables import read_table, stream_table, table_path

__all__ = ["read_table", "stream_table", "table_path"]
