"""Readers and writers: Parquet tables, CSV exports, message folders and topics."""

from postlytics.sources.tables import read_table, table_path
from postlytics.sources.messages import read_message_stream, write_json_messages

__all__ = ["read_table", "table_path",
           "read_message_stream", "write_json_messages"]
