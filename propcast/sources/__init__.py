"""Readers and writers: Parquet tables, landed JSON-lines files and topics."""
