"""Table schemas and readers that bind input columns by name."""

from promosight.sources.tables import (
    SCHEMAS,
    TABLE_NAMES,
    bind_columns,
    check_columns,
    load_tables,
    read_checked,
    read_table,
)

__all__ = ["SCHEMAS", "TABLE_NAMES", "bind_columns", "check_columns", "load_tables", "read_checked", "read_table"]
