"""Deduplication of events that the tracker sent more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.filters import filter_timestamped
from shoptrail.operators.skew import HotKeys, partitioned, estimate_task_count
from shoptrail.sources.tables import EVENT_COLUMNS

_CONTENT_COLUMNS = [name for name in EVENT_COLUMNS if name != "seq"]
_DEDUP_KEYS = [*_CONTENT_COLUMNS, "untimed"]


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``seq``, keeping the lowest ``seq`` and a ``copies`` count.

    Comparison is null-safe, and null differs from the empty string. Events without a timestamp are
    never deduplicated, since a duplicate cannot be distinguished from a real repeat.

    Only hot keys are pre-aggregated to one row per task before the shuffle. Most events are unique,
    so map-side aggregation would hold a whole input split in memory and save nothing.
    """
    events = events.withColumn("untimed", F.when(F.isnull("received_at"), F.col("seq")))
    digest = F.xxhash64(*_DEDUP_KEYS)
    hot_keys = HotKeys.sample(events.select("seq", digest.alias("digest")), ["digest"])
    is_hot_key = digest.isin(hot_keys.values("digest"))
    deduplicated = _aggregate_duplicates(
        partitioned(events.filter(~is_hot_key), hot_keys.tasks, *_DEDUP_KEYS)
    )
    return (
        deduplicated.unionByName(_aggregate_duplicates(events.filter(is_hot_key)))
        if hot_keys
        else deduplicated
    )


def drop_known_events(events: DataFrame, known_events: DataFrame) -> DataFrame:
    """Drop events that duplicate ``known_events``. Both inputs should already be deduplicated.

    Both inputs are counted to size the join tasks, so they should be read directly from a table.
    """
    known_count = known_events.count()
    if not known_count:
        return events
    # Wrap the columns in a struct to make the comparison null-safe.
    join_key = F.struct(*_CONTENT_COLUMNS)
    known_events = filter_timestamped(known_events).select(join_key.alias("_known"))
    if num_tasks := estimate_task_count(
        events.sparkSession, events.count() + known_count
    ):
        events = events.repartition(num_tasks, join_key)
        known_events = known_events.repartition(num_tasks, "_known")
    return events.join(known_events, join_key == F.col("_known"), "left_anti")


def _aggregate_duplicates(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(*_DEDUP_KEYS)
        .agg(F.min("seq").alias("seq"), F.count("*").alias("copies"))
        .select(*EVENT_COLUMNS, "copies")
    )
