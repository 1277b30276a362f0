"""Readers, load jobs with quarantine, and atomic publishing."""

from bankflow.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
