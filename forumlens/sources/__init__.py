"""Declared schemas, table readers and sinks of the forum export."""

from forumlens.sources.schemas import SCHEMAS, TABLES
from forumlens.sources.tables import ForumTables, read_table

__all__ = ["SCHEMAS", "TABLES", "ForumTables", "read_table"]
