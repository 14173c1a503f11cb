"""Reading raw and clean tables, and writing table snapshots."""

from readerpulse.sources.tables import (
    raw_table_path,
    read_landed_files,
    read_raw,
    read_raw_csv,
    read_table,
    register_views,
    write_raw_csv,
    write_table,
)

__all__ = ["raw_table_path", "read_landed_files", "read_raw", "read_raw_csv", "read_table",
           "register_views", "write_raw_csv", "write_table"]
