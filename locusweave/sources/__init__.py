"""Readers for annotation releases: delimited text, archives, file sets and written tables."""

from locusweave.sources.delimited import (
    header_names,
    qcol,
    read_delimited,
    read_partitioned,
    read_preamble_table,
    read_region,
    union_shards,
)
from locusweave.sources.dialect import CSV, TSV, Dialect, separator
from locusweave.sources.files import (
    list_files,
    parse_member_lines,
    read_archive_lines,
    union_files_by_name,
)
from locusweave.sources.splits import read_in_ranges

__all__ = [
    "CSV",
    "TSV",
    "Dialect",
    "header_names",
    "list_files",
    "parse_member_lines",
    "qcol",
    "read_archive_lines",
    "read_delimited",
    "read_in_ranges",
    "read_partitioned",
    "read_preamble_table",
    "read_region",
    "separator",
    "union_files_by_name",
    "union_shards",
]
