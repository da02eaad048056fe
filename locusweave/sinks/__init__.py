"""Parquet and CSV writers for loaded tables."""

from locusweave.sinks.releases import publish_bundle, read_published, refresh_changed
from locusweave.sinks.writers import (
    BundleItem,
    export_csv_chunks,
    refresh_partitions,
    write_bundle,
    write_by_position,
    write_parallel,
    write_partitioned,
    write_single_file,
)

__all__ = [
    "BundleItem",
    "export_csv_chunks",
    "publish_bundle",
    "read_published",
    "refresh_changed",
    "refresh_partitions",
    "write_bundle",
    "write_by_position",
    "write_parallel",
    "write_partitioned",
    "write_single_file",
]
