"""Reading crash tables and writing answers."""

from crashlens.sources.csv import (
    CSV_NULL_TEXT,
    read_csv_inferred,
    read_csv_report,
    read_csv_strings,
    read_csv_table,
    write_csv,
    write_csv_report,
)
from crashlens.sources.csv_ranges import cut_large_files
from crashlens.sources.tables import load_table, load_tables, table_path
from crashlens.sources.views import register_views

__all__ = [
    "CSV_NULL_TEXT",
    "cut_large_files",
    "load_table",
    "load_tables",
    "read_csv_inferred",
    "read_csv_report",
    "read_csv_strings",
    "read_csv_table",
    "register_views",
    "table_path",
    "write_csv",
    "write_csv_report",
]
