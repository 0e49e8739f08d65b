"""A ledger that incrementally maintains any of the event, counter and path frequency tables.

The tables are updated atomically, with one commit per delivery, and always match a full recompute.
Replayed deliveries are skipped, and an interrupted run resumes at the first uncommitted delivery.

Applying a correction requires retracting the event's previous version. A ledger with an event table
looks it up there and needs no historical input. A ledger with only aggregates rereads the inputs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.maintenance import counters, event_table, path_counts
from shoptrail.maintenance.deliveries import Deliveries, EventHistory
from shoptrail.maintenance.event_table import EVENTS
from shoptrail.sources.scratch import materialize, scratch_scope
from shoptrail.sources.store import Store, Table
from shoptrail.sources.tables import EVENTS_SCHEMA

# Maximum number of deliveries that share one history scan when processing a backlog.
DELIVERIES_PER_PASS = 7

EXPIRED, ERASED = "expired", "erased"

# Tombstones that keep deleted events from being reinserted, and rows that arrived after expiry.
DELETED = Table("deleted", "seq bigint, reason string")
QUARANTINE = Table("quarantine", f"{EVENTS_SCHEMA}, batch_day date")

_FOLLOWERS = {
    maintainer.table.name: maintainer
    for maintainer in (event_table.FOLLOWER, counters.MAINTAINER, path_counts.FOLLOWER)
}


class Ledger:
    """Keeps a store's tables in sync with its input deliveries."""

    def __init__(self, store: Store, deliveries: Deliveries):
        store.claim("ledger of the deliveries")
        self.store, self._deliveries = store, deliveries
        self._input_checked = False

    def keep(self, *tables: Table) -> "Ledger":
        """Register and load any missing ``tables``, as of the deliveries applied so far."""
        existing_tables = self.store.note("tables", [])
        missing_tables = [
            table.name for table in tables if table.name not in existing_tables
        ]
        if missing_tables:
            history = self.history()
            with scratch_scope():
                for name in missing_tables:
                    _FOLLOWERS[name].load(self.store, history.current(history.versions))
            self.store.commit(
                tables=existing_tables + missing_tables,
                deliveries=self.store.note("deliveries", []),
                first_load=self.store.note("first_load") or self._first_load_mark(),
            )
        return self

    def catch_up(self) -> "Ledger":
        """Apply pending deliveries, in order, to all registered tables."""
        applied_days = self.store.note("deliveries")
        pending_days = [day for day in self._deliveries.days if day not in applied_days]
        if pending_days and applied_days and pending_days[0] < applied_days[-1]:
            raise ValueError(
                f"Deliveries {pending_days} must come after all applied ones, {applied_days}"
            )
        for start in range(0, len(pending_days), DELIVERIES_PER_PASS):
            days = pending_days[start : start + DELIVERIES_PER_PASS]
            with scratch_scope():
                accepted, quarantined = self._admit(self._deliveries.brought(days))
                changed_events = self._deliveries.changed_events(
                    self.history(), accepted, days
                )
                changes = self.find_changes(changed_events, len(days))
                for update_number, day in enumerate(days, 1):
                    self.write_changes(changes, update_number)
                    if quarantined is not None:
                        self.store.write(
                            QUARANTINE, quarantined.filter(F.col("batch_day") == day)
                        )
                    self.store.commit(deliveries=[*self.store.note("deliveries"), day])
        return self

    def history(self) -> EventHistory:
        """Return the history of the events reflected in the tables, excluding expired events."""
        if EVENTS.name in self.store.note("tables", []):
            return EventHistory(self.store.read(EVENTS).drop(EVENTS.day))
        fingerprint = self.store.note("first_load")
        if (
            fingerprint
            and not self._input_checked
            and fingerprint != self._first_load_mark()
        ):
            raise ValueError(
                "The first load has changed; new events must come as a delivery"
            )
        self._input_checked = True
        return self._deliveries.history(self.store.note("deliveries", []))

    def find_changes(
        self, changed_events: DataFrame, num_updates: int = 1
    ) -> dict[str, DataFrame]:
        """Compute each table's changes from ``changed_events``, keyed by table name."""
        table_names = self.store.note("tables")
        history = self.history()
        changed_events = (
            materialize(changed_events)
            if len(table_names) > 1 or EVENTS.name in table_names
            else changed_events
        )
        changes = {}
        for name in table_names:
            table_changes = _FOLLOWERS[name].find_changes(
                self.store, history, changed_events, num_updates
            )
            # The event table's changes are the changed events, which are already materialized.
            changes[name] = (
                table_changes if name == EVENTS.name else materialize(table_changes)
            )
        return changes

    def write_changes(
        self,
        changes: dict[str, DataFrame],
        update_number: int = 1,
        rewrite: bool = False,
    ) -> None:
        """Stage one update from :meth:`find_changes`. It takes effect on the next commit."""
        for name, table_changes in changes.items():
            update_changes = table_changes.filter(
                F.col("update") == update_number
            ).drop("update")
            _FOLLOWERS[name].merge(self.store, update_changes, rewrite)

    def _admit(self, incoming: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split incoming rows into accepted and quarantined rows, dropping erased events."""
        if not self.store.partitions(DELETED):
            return incoming, None
        is_expired = F.unix_micros("received_at") < F.lit(
            self.store.note("expired_before")
        )
        classified = materialize(
            incoming.join(self.store.read(DELETED), "seq", "left").withColumn(
                "reason", F.coalesce("reason", F.when(is_expired, EXPIRED))
            )
        )
        accepted = classified.filter(F.isnull("reason")).drop("reason")
        return accepted, classified.filter(F.col("reason") == EXPIRED)

    def _first_load_mark(self) -> list[int | None]:
        """Fingerprint the initial load (row count, checksum) to detect added or removed events."""
        return list(
            self._deliveries.first_load.agg(
                F.count("*"), F.bit_xor(F.hash("seq"))
            ).first()
        )
