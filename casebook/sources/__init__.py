"""Table loading with declared schemas, delimited-text readers and table sinks."""

from casebook.sources.files import (
    read_delimited,
    read_labeled_lines,
    read_wide,
    write_csv,
    write_delimited,
    write_labeled_lines,
    write_table,
    write_wide,
)
from casebook.sources.tables import SCHEMAS, SECTOR_COLUMNS, load_table, register_views, table_path

__all__ = [
    "SCHEMAS",
    "SECTOR_COLUMNS",
    "load_table",
    "read_delimited",
    "read_labeled_lines",
    "read_wide",
    "register_views",
    "table_path",
    "write_csv",
    "write_delimited",
    "write_labeled_lines",
    "write_table",
    "write_wide",
]
