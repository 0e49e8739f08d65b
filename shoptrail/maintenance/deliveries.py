"""Change detection for daily deliveries of new, late, duplicate and corrected events.

Events are keyed by ``seq``, and the most recently delivered version fully replaces earlier ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.sieve import BloomFilter
from shoptrail.operators.skew import partitioned, estimate_task_count
from shoptrail.sources.store import Store, Table


@dataclass(frozen=True)
class EventHistory:
    """The version history of the events processed so far.

    Attributes:
        versions: Event versions, each with its ``batch_day``. May include superseded versions.
        latest: The ``latest`` batch day of each delivered ``seq``. Only needed if ``versions`` may
            include superseded versions.
    """

    versions: DataFrame
    latest: DataFrame | None = None

    def current(self, versions: DataFrame) -> DataFrame:
        """Drop superseded rows from ``versions``. Filter the input first to reduce join cost."""
        if self.latest is None:
            return versions
        joined = versions.join(self.latest, "seq", "left")
        return joined.filter(F.col("batch_day").eqNullSafe(F.col("latest"))).drop(
            "latest"
        )


@dataclass(frozen=True, kw_only=True)
class TableMaintainer:
    """Callbacks that load a stored table and incrementally update it as events change.

    Attributes:
        load: Populates the table from all current events.
        find_changes: Returns the table's changes, each tagged with its ``update``. Takes the store,
            the history, the changed events in the format of :mod:`shoptrail.operators.changes`,
            and the number of updates.
        merge: Writes the changes for one update, optionally purging superseded rows from the files.
    """

    table: Table
    load: Callable[[Store, DataFrame], None]
    find_changes: Callable[[Store, EventHistory, DataFrame, int], DataFrame]
    merge: Callable[[Store, DataFrame, bool], None]


class Deliveries:
    """The initial event load and all subsequent deliveries, each identified by its ISO date."""

    def __init__(self, events: DataFrame, delivered_events: DataFrame):
        self.first_load = events.withColumn("batch_day", F.lit(None).cast("date"))
        self._delivered = delivered_events
        by_day = delivered_events.groupBy(F.col("batch_day").cast("string"))
        batch_stats = by_day.agg(F.min("seq"), F.max("seq"), F.count("*")).collect()
        self._spans = {
            day: (min_seq, max_seq) for day, min_seq, max_seq, _ in batch_stats
        }
        self._sizes = {day: row_count for day, _, _, row_count in batch_stats}
        self.days = sorted(self._spans)

    def brought(self, days: Sequence[str]) -> DataFrame:
        """Return the deduplicated rows of the given consecutive deliveries."""
        num_tasks = estimate_task_count(
            self._delivered.sparkSession, sum(self._sizes[day] for day in days)
        )
        # Partition by seq so that downstream steps on the same key reuse this shuffle.
        return partitioned(self._of_days(days), num_tasks, "seq").distinct()

    def history(self, applied_days: Sequence[str]) -> EventHistory:
        """Rebuild the history from the inputs as of ``applied_days``, a prefix of ``self.days``."""
        if not applied_days:
            return EventHistory(self.first_load)
        if list(applied_days) != self.days[: len(applied_days)]:
            raise ValueError(
                f"The deliveries must begin with those applied so far, {applied_days}"
            )
        delivered_events = self.brought(applied_days)
        latest = delivered_events.groupBy("seq").agg(F.max("batch_day").alias("latest"))
        return EventHistory(self.first_load.unionByName(delivered_events), latest)

    def changed_events(
        self, history: EventHistory, incoming: DataFrame, days: Sequence[str]
    ) -> DataFrame:
        """Return the versions added or superseded on ``days``, treating each day as one update.

        History files outside the deliveries' ``seq`` range are skipped.
        """
        seq_bounds = [bound for day in days for bound in self._spans[day]]
        candidates = history.versions.filter(
            F.col("seq").between(min(seq_bounds), max(seq_bounds))
        )
        bloom_filter = BloomFilter(self._of_days(days), "seq")
        update_number = F.array_position(
            F.lit(list(days)).cast("array<date>"), F.col("batch_day")
        )
        incoming = incoming.withColumn("since", update_number.cast("int"))
        next_update = F.lead("since").over(
            Window.partitionBy("seq").orderBy("batch_day")
        )
        superseded = (
            bloom_filter.passing(candidates)
            .withColumn("since", F.lit(0))
            .join(incoming.groupBy("seq").agg(F.min("since").alias("until")), "seq")
            .withColumn("until", F.coalesce(next_update, "until"))
            .filter(F.col("until") > 0)
        )
        return superseded.unionByName(incoming.withColumn("until", next_update))

    def _of_days(self, days: Sequence[str]) -> DataFrame:
        return self._delivered.filter(F.col("batch_day").between(days[0], days[-1]))
