"""Declared schemas, readers, writers and warehouse extracts."""

from kitchenload.sources.tables import SCHEMAS, Tables, read_table
from kitchenload.sources.sinks import write_table

__all__ = ["SCHEMAS", "Tables", "read_table", "write_table"]
