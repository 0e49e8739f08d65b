"""Streaming jobs that update product paths whenever an event extends or splits one."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import VISIT_TIMEOUT, to_micros, utc_day
from shoptrail.maintenance.path_counts import PATH_COUNTS, frequency_changes
from shoptrail.operators.changes import ADDED, REMOVED, changed_paths
from shoptrail.operators.filters import filter_browsing_events, filter_timestamped
from shoptrail.operators.merge import merge_counts, read_counts, summed
from shoptrail.operators.paths import PATH_INPUT_COLUMNS, STEPS_TYPE
from shoptrail.operators.skew import (
    partitioned,
    override_shuffle_partitions,
    estimate_task_count,
)
from shoptrail.sources.scratch import materialize
from shoptrail.sources.store import Store, Table
from shoptrail.streaming.job import CommitMetadata, StreamJob, get_max_event_time
from shoptrail.streaming.timelines import merge_into_timelines

_PATH_COLUMNS = (
    "first_seq bigint, anonymous_id string, ended_at timestamp, ending string, "
    f"steps {STEPS_TYPE}, end_day date, sign bigint"
)
FINISHED_PATHS = Table("finished_paths", _PATH_COLUMNS, "end_day", counts=("sign",))
PENDING_PATHS = Table("waiting_paths", _PATH_COLUMNS)


def path_counter() -> StreamJob:
    """Build a job that maintains path frequencies from events. Open runs count as paths."""

    def apply(events: DataFrame, store: Store) -> None:
        affected_events = merge_into_timelines(events, store)
        changes = frequency_changes(affected_events)
        with override_shuffle_partitions(
            store.spark, estimate_task_count(store.spark, affected_events.count())
        ):
            merge_counts(store, PATH_COUNTS, changes.drop("update"))

    return StreamJob(
        name="path counts",
        prepare=lambda events: filter_browsing_events(events).select(
            *PATH_INPUT_COLUMNS
        ),
        apply=apply,
        result=lambda store: read_counts(store, PATH_COUNTS),
    )


def path_publisher(timeout: timedelta = VISIT_TIMEOUT) -> StreamJob:
    """Build a job that consumes events and publishes each path once it has an ``ending``.

    The ending is ``cart`` for a cart add, ``event`` if another event follows within the timeout,
    or ``timeout`` once the stream's maximum event time is at least that far past the last step.
    Paths never span such an inactivity gap. Late events correct previously published paths.
    """

    def apply(events: DataFrame, store: Store) -> CommitMetadata:
        max_event_time = get_max_event_time(events, store)
        paths = changed_paths(
            merge_into_timelines(filter_browsing_events(events), store), timeout=timeout
        )
        ending = F.when(F.col("carted"), "cart").when(F.col("interrupted"), "event")
        pending_paths = store.read(PENDING_PATHS)
        annotated_paths = paths.withColumns(
            {"ending": ending, "end_day": utc_day("ended_at")}
        )
        changes = materialize(annotated_paths.select(*pending_paths.columns))
        retractions = changes.filter(F.col("sign") == REMOVED)

        def mark_timed_out(df: DataFrame, as_of_micros: int | None) -> DataFrame:
            timed_out = F.unix_micros("ended_at") + to_micros(timeout) <= F.lit(
                as_of_micros
            )
            return df.withColumn(
                "ending", F.coalesce("ending", F.when(timed_out, "timeout"))
            )

        retained_paths = pending_paths.join(
            retractions.select("first_seq"), "first_seq", "left_anti"
        )
        candidates = mark_timed_out(
            retained_paths.unionByName(changes.filter(F.col("sign") == ADDED)),
            max_event_time,
        )
        # Evaluate retractions as of the previous batch so they match what was published, if anything.
        revisions = candidates.unionByName(
            mark_timed_out(retractions, store.note("clock"))
        )
        # Each path has few revisions, so map-side aggregation would buffer a split for no benefit.
        num_tasks = estimate_task_count(
            store.spark, changes.count() + pending_paths.count()
        )
        finished_paths = partitioned(
            revisions.filter(F.isnotnull("ending")), num_tasks, "first_seq"
        )
        merge_counts(store, FINISHED_PATHS, summed(FINISHED_PATHS, finished_paths))
        store.write(
            PENDING_PATHS,
            candidates.filter(F.isnull("ending")),
            replacing=store.partitions(PENDING_PATHS),
        )
        return {"clock": max_event_time}

    return StreamJob(
        name=f"paths with the timeout {timeout}",
        prepare=lambda events: filter_timestamped(events).select(
            *PATH_INPUT_COLUMNS, "section"
        ),
        apply=apply,
        result=lambda store: read_counts(store, FINISHED_PATHS).drop("end_day", "sign"),
    )
