"""Sources and sinks: project tables, CSV landing, JDBC extraction and the versioned table store."""

from salesmart.sources.tables import read_table

__all__ = ["read_table"]
