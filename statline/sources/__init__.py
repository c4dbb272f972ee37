"""Table readers with declared schemas, and replay of stored tables as file streams."""

from statline.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
