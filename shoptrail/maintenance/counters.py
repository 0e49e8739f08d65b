"""Incremental maintenance of the stored user-product counters.

Each update adds the counts of its events and retracts the counts of the versions they supersede.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.maintenance.deliveries import TableMaintainer, EventHistory
from shoptrail.operators.changes import signed_changes
from shoptrail.operators.filters import filter_signed_in
from shoptrail.operators.merge import any_nonzero, merge_counts
from shoptrail.operators.touches import (
    COUNTERS,
    COUNTERS_SCHEMA,
    count_user_products,
    counters,
    explode_interactions,
)
from shoptrail.sources.store import Store, Table

USER_PRODUCT_COUNTS = Table(
    "user_product_counts",
    f"user_id string, product_id string, {COUNTERS_SCHEMA}",
    bucket_by=("user_id", "product_id"),
    counts=tuple(COUNTERS),
)


def _load(store: Store, events: DataFrame) -> None:
    store.load(USER_PRODUCT_COUNTS, count_user_products(events))


def _find_changes(
    store: Store, history: EventHistory, changed: DataFrame, updates: int
) -> DataFrame:
    return (
        explode_interactions(filter_signed_in(signed_changes(changed, updates)))
        .groupBy("update", "user_id", "product_id")
        .agg(*counters(F.col("sign")))
        .filter(any_nonzero(COUNTERS))
    )


def _merge(store: Store, changes: DataFrame, rewrite: bool) -> None:
    merge_counts(store, USER_PRODUCT_COUNTS, changes, rewrite)


MAINTAINER = TableMaintainer(
    table=USER_PRODUCT_COUNTS, load=_load, find_changes=_find_changes, merge=_merge
)
