"""Helpers for tracking a job's store reads and writes."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from shoptrail.sources.store import Store


def simulate_previous_run():
    """Return a context manager that treats writes in its block as made by another process."""
    return patch("shoptrail.sources.store._written_in_this_run", {})


def count_rows_by_file(root):
    """Return the row count of each Parquet data file under ``root``."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(root).rglob("part-*.parquet")
    }


@contextmanager
def files_written(root):
    """Yield a dict that is populated on exit with the row count of each new file under ``root``."""
    initial_counts = count_rows_by_file(root)
    written_counts = {}
    yield written_counts
    written_counts.update(count_rows_by_file(root).items() - initial_counts.items())


@contextmanager
def partitions_read(table):
    """Yield a list that captures the partitions requested by each read of ``table``."""
    requested_partitions = []
    original_read = Store.read

    def spy_read(store, requested_table, partitions=None):
        if requested_table == table:
            requested_partitions.append(partitions)
        return original_read(store, requested_table, partitions)

    with patch.object(Store, "read", spy_read):
        yield requested_partitions
