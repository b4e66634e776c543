"""Readers: Parquet tables, delimited text exports and line-oriented corpora."""
from ledgerline.sources.tables import read_table, sql_over_views, typed_records
from ledgerline.sources.text import text_lines

__all__ = [
    "read_table",
    "sql_over_views",
    "text_lines",
    "typed_records",
]
