"""Reading input tables, declared schemas, ingestion and the stored-table writer."""

from linepulse.sources.tables import Tables, read_table, require_columns
from linepulse.sources.store import Store

__all__ = ["Tables", "read_table", "require_columns", "Store"]
