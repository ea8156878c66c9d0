"""Sources and sinks: declared schemas, table readers, lookup reader, raw load."""

from .schemas import SCHEMAS, TABLE_NAMES
from .tables import Marketplace, marketplace, read_table, table_path

__all__ = ["SCHEMAS", "TABLE_NAMES", "Marketplace", "marketplace", "read_table", "table_path"]
