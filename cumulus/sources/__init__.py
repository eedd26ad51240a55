"""Readers and writers: stored tables, run folders, CSV text, topics and sinks."""

from cumulus.sources.tables import read_table
from cumulus.sources.storage import (
    storage_root,
    new_run_dir,
    write_partitions,
    write_and_read,
    read_partition,
)

__all__ = [
    "read_table",
    "storage_root",
    "new_run_dir",
    "write_partitions",
    "write_and_read",
    "read_partition",
]
