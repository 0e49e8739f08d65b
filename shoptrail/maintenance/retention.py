"""Retention jobs that delete events from a ledger: user erasure requests and age-based expiry.

Each job is a single commit, so it is safe to rerun after an interruption. After committing, it
immediately removes the superseded files that this run wrote. Files from earlier runs are never
removed; a warning reports how many folders remain, and ``shoptrail unused`` lists them.
"""

import warnings
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import VIEW, is_kind, event_order_key
from shoptrail.functions.times import EPOCH, to_micros
from shoptrail.maintenance.counters import USER_PRODUCT_COUNTS
from shoptrail.maintenance.event_table import EVENTS
from shoptrail.maintenance.ledger import DELETED, ERASED, EXPIRED, QUARANTINE, Ledger
from shoptrail.maintenance.path_counts import EXPIRED_RUNS, PATH_COUNTS
from shoptrail.operators.enrich import with_resolved_user
from shoptrail.operators.filters import filter_browsing_events, filter_nonempty_ids
from shoptrail.operators.merge import summed
from shoptrail.operators.paths import PATH_INPUT_COLUMNS, VISITOR_KEY
from shoptrail.operators.sieve import BloomFilter
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.sources.scratch import materialize, scratch_scope
from shoptrail.sources.store import Store

ALL_TABLES = (EVENTS, USER_PRODUCT_COUNTS, PATH_COUNTS)


def erase_users(ledger: Ledger, requests: DataFrame) -> None:
    """Delete the events of each requested ``user_id`` and retract them from all aggregates.

    This includes signed-out events that :func:`with_resolved_user` attributes to the user. Only the
    timelines of their visitor ids are processed, and no delivery can restore an erased event.
    """
    store = ledger.keep(*ALL_TABLES).store
    with scratch_scope():
        users = materialize(
            filter_nonempty_ids(requests, "user_id").select("user_id").distinct()
        )

        def exclude_erased_users(df: DataFrame) -> DataFrame:
            return df.join(users, "user_id", "left_anti")

        erased_events = _filter_by_owner(ledger.history().versions, users)
        changes = ledger.find_changes(
            erased_events.withColumns({"since": F.lit(0), "until": F.lit(1)})
        )
        # Drop an erased user's counters entirely, since they may also include expired events.
        count_deltas = changes.pop(USER_PRODUCT_COUNTS.name).drop("update")
        counts = store.read(USER_PRODUCT_COUNTS).unionByName(count_deltas)
        for table, df in {
            USER_PRODUCT_COUNTS: summed(
                USER_PRODUCT_COUNTS, exclude_erased_users(counts)
            ),
            QUARANTINE: exclude_erased_users(store.read(QUARANTINE)),
        }.items():
            store.load(table, df)
        ledger.write_changes(changes, rewrite=True)
        store.write(DELETED, changes[EVENTS.name].withColumn("reason", F.lit(ERASED)))
        store.commit()
    _remove_replaced_files(store)


def expire_events(ledger: Ledger, cutoff: datetime) -> None:
    """Delete events older than ``cutoff``, leaving counters and path frequencies unchanged.

    Only their ``seq`` is retained, plus the steps of each visitor's trailing run of views if no
    expired event ends it. Afterwards, any delivered row that is older than the cutoff or corrects
    an expired event is quarantined. Events without a timestamp never expire.
    """
    store = ledger.keep(*ALL_TABLES).store
    cutoff_micros = to_micros(cutoff.astimezone() - EPOCH)
    if cutoff_micros > store.note("expired_before", cutoff_micros - 1):
        is_expired = F.col("received_at") < F.timestamp_micros(F.lit(cutoff_micros))
        affected_partitions = store.touched(
            EVENTS, store.read(EVENTS).filter(is_expired)
        )
        events = store.read(EVENTS, affected_partitions)
        expired_steps = filter_browsing_events(events.filter(is_expired)).select(
            *PATH_INPUT_COLUMNS
        )
        trailing_views = _trailing_views(
            expired_steps.unionByName(store.read(EXPIRED_RUNS))
        )
        store.write(
            EXPIRED_RUNS, trailing_views, replacing=store.partitions(EXPIRED_RUNS)
        )
        expired_events = events.filter(is_expired).withColumn("reason", F.lit(EXPIRED))
        store.write(DELETED, store.read(DELETED, ()), arranged=expired_events)
        store.write(EVENTS, events.filter(~is_expired), replacing=affected_partitions)
        store.commit(expired_before=cutoff_micros)
    _remove_replaced_files(store)


def _filter_by_owner(events: DataFrame, users: DataFrame) -> DataFrame:
    signed_in_events = (
        BloomFilter(users, "user_id")
        .passing(events)
        .join(users, "user_id", "left_semi")
    )
    visitors = materialize(signed_in_events.select(*VISITOR_KEY).distinct())
    candidate_events = BloomFilter(visitors, *VISITOR_KEY).passing(events)
    visitor_events = materialize(
        join_skewed_lookup(candidate_events, visitors, *VISITOR_KEY, how="left_semi")
    )
    return (
        with_resolved_user(visitor_events)
        .join(users.toDF("owner"), "owner", "left_semi")
        .drop("owner")
    )


def _trailing_views(events: DataFrame) -> DataFrame:
    """Return the views after each visitor's last non-view event, or all views if there is none."""
    last_non_views = (
        events.filter(~is_kind(VIEW))
        .groupBy(*VISITOR_KEY)
        .agg(F.max(event_order_key()).alias("ending"))
    )
    views = join_skewed_lookup(
        events.filter(is_kind(VIEW)), last_non_views, *VISITOR_KEY, how="left"
    )
    return views.filter(
        F.isnull("ending") | (event_order_key() > F.col("ending"))
    ).drop("ending")


def _remove_replaced_files(store: Store) -> None:
    store.reclaim()
    if unused_folders := store.unused_folders():
        warnings.warn(
            f"{len(unused_folders)} replaced folders of earlier runs, such as {unused_folders[0]}, may still hold "
            "deleted events. Remove those that `shoptrail unused` lists.",
            stacklevel=3,
        )
