"""Merge-on-read table updates whose cost scales with the size of the change.

Changes are appended to their partitions and merged with the existing rows at read time. A
partition is compacted only once its changes are large relative to its base data.

In a table with ``counts``, changes are signed deltas and all other columns form the key. A table
of plain rows can be maintained the same way, using a single count column of +1 or -1.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.sources.store import Store, Table

# Compact a partition when its changes exceed this fraction of its base data, measured in bytes.
MAX_CHANGE_SHARE = 0.5

Resolver = Callable[[DataFrame], DataFrame]


def write_changes(
    store: Store,
    table: Table,
    changes: DataFrame,
    resolver: Resolver,
    rewrite: bool = False,
) -> None:
    """Append ``changes``. With ``rewrite``, compact all partitions to purge superseded rows.

    ``resolver`` reduces any mix of table rows and changes to the smallest equivalent set of rows.
    ``changes`` must already be in that form.
    """
    to_compact = (
        store.partitions(table) if rewrite else _partitions_to_compact(store, table)
    )
    if to_compact:
        changes = resolver(store.read(table, to_compact).unionByName(changes))
    store.write(table, changes, replacing=to_compact)


def read_resolved(store: Store, table: Table, resolver: Resolver) -> DataFrame:
    """Read the table with changes applied. Partitions without changes are not shuffled."""
    changed = store.partitions(table, min_folders=2)
    unchanged_df = store.read(table, store.partitions(table) - changed)
    return (
        unchanged_df.unionByName(resolver(store.read(table, changed)))
        if changed
        else unchanged_df
    )


def merge_counts(
    store: Store, table: Table, deltas: DataFrame, rewrite: bool = False
) -> None:
    """Upsert signed ``deltas``, one row per key, into a counts table.

    New keys are inserted, existing keys are incremented, and keys with all-zero counts are deleted.
    """
    deltas = deltas.filter(any_nonzero(table.counts))
    write_changes(store, table, deltas, partial(summed, table), rewrite)


def read_counts(store: Store, table: Table) -> DataFrame:
    """Read a counts table, returning one row per key."""
    return read_resolved(store, table, partial(summed, table))


def summed(table: Table, rows: DataFrame) -> DataFrame:
    """Sum the count columns by key, and drop keys whose totals are all zero."""
    keys = [name for name in rows.columns if name not in table.counts]
    totals = rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in table.counts)
    )
    return totals.filter(any_nonzero(table.counts))


def any_nonzero(counts: Collection[str]) -> Column:
    """Return whether any of the given columns is nonzero."""
    return F.greatest(F.lit(False), *(F.col(name) != 0 for name in counts))


def _partitions_to_compact(store: Store, table: Table) -> set[str]:
    changed = store.partitions(table, min_folders=2)
    sizes = {partition: store.folder_sizes(table, partition) for partition in changed}
    return {p for p in changed if sum(sizes[p][1:]) > MAX_CHANGE_SHARE * sizes[p][0]}
