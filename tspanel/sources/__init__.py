"""Reading and writing tables: Parquet tables, CSV files, workbooks."""

from tspanel.sources.tables import (
    read_table,
    table_row_counts,
    create_table_if_absent,
    replace_table,
    shared_scratch_dir,
)
from tspanel.sources.csv import write_csv, read_csv

__all__ = [
    "read_table",
    "table_row_counts",
    "create_table_if_absent",
    "replace_table",
    "shared_scratch_dir",
    "write_csv",
    "read_csv",
]
