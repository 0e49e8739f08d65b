"""Exclude visitors, such as known bots, from a ledger's path frequencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.maintenance.ledger import Ledger
from shoptrail.maintenance.path_counts import (
    EXCLUDED_VISITORS,
    PATH_COUNTS,
    read_visitor_timelines,
)
from shoptrail.operators.changes import ADDED, REMOVED
from shoptrail.operators.merge import merge_counts
from shoptrail.operators.paths import VISITOR_KEY, find_paths
from shoptrail.operators.skew import HotKeys
from shoptrail.sources.scratch import materialize, scratch_scope


def exclude_visitors(ledger: Ledger, visitors: DataFrame) -> None:
    """Replace the exclusion list with ``visitors`` and adjust the stored path frequencies.

    The list is persisted and also applies to later deliveries. Each run retracts the paths of newly
    excluded visitors and restores those of visitors removed from the list, so reclassifying a
    visitor needs no full recompute. Fully expired paths are left unchanged.
    """
    store = ledger.keep(PATH_COUNTS).store
    visitors = visitors.select(*VISITOR_KEY).distinct()
    previously_excluded = store.read(EXCLUDED_VISITORS)
    newly_excluded = visitors.subtract(previously_excluded).withColumn(
        "sign", F.lit(REMOVED)
    )
    reinstated = previously_excluded.subtract(visitors).withColumn("sign", F.lit(ADDED))
    with scratch_scope():
        changed_visitors = materialize(newly_excluded.unionByName(reinstated))
        if changed_visitors.isEmpty():
            return
        history = ledger.history()
        timelines = read_visitor_timelines(
            store,
            history,
            changed_visitors,
            HotKeys.sample(history.versions, VISITOR_KEY),
        )
        paths = find_paths(materialize(timelines), [*VISITOR_KEY, "sign"])
        deltas = paths.groupBy("steps").agg(F.sum("sign").alias("frequency"))
        merge_counts(store, PATH_COUNTS, deltas)
        store.write(
            EXCLUDED_VISITORS, visitors, replacing=store.partitions(EXCLUDED_VISITORS)
        )
        store.commit()
