"""Readers of landed data and writers of the storage zones."""

from trailstat.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
