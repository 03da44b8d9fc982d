"""Table sources and sinks."""

from relspark.sources.tables import read_table, write_table, read_written

__all__ = ["read_table", "write_table", "read_written"]
