"""Table schemas, readers and writers."""

from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
