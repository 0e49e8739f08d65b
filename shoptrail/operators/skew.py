"""Hot key detection and skew-aware joins.

A single bot, the shared null visitor id or a bestseller can account for a third of all events,
which is too much for one task. These *hot* keys are detected from a sample of bounded size. The
sample only determines how rows are distributed across tasks; it never affects results.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from math import ceil
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.session import settings, shuffle_partitions

# One row per stride is sampled. A key is hot when its sampled row count reaches the threshold.
STRIDE_SETTING = "spark.shoptrail.skew.sampleStride"
MIN_STRIDE = 4096
THRESHOLD_SETTING = "spark.shoptrail.skew.hotKeySamples"
DEFAULT_THRESHOLD = 10

# Sample size cap. Below it, each sampled row represents one stride of input rows, so the size of
# slices and unsliced keys does not grow with the table.
MAX_SAMPLES = 1 << 18

# Target number of rows per sort or aggregation task.
TASK_ROWS_SETTING = "spark.shoptrail.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000


def estimate_task_count(spark: SparkSession, row_count: float) -> int | None:
    """Return the task count for ``row_count`` rows, or None if the session default is enough.

    Adaptive execution sizes tasks by compressed bytes and never exceeds the session's partition
    count. Events are many times larger in memory, and each sort in a stage needs as much again.
    """
    tasks = ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    default_tasks = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return tasks if tasks > default_tasks else None


def partitioned(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using the task count from :func:`estimate_task_count`."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def override_shuffle_partitions(
    spark: SparkSession, tasks: int | None
) -> AbstractContextManager:
    """Apply the task count from :func:`estimate_task_count` to shuffles run in a ``with`` block.

    Unlike :func:`partitioned`, this preserves map-side aggregation and top-N limits, so a hot key
    does not send all its rows to one task. Very small partitions are still coalesced.
    """
    if not tasks:
        return nullcontext()
    overrides = {
        "spark.sql.shuffle.partitions": max(tasks, shuffle_partitions(spark)),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": tasks,
    }
    return settings(spark, overrides)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table in a way that lets adaptive execution split hot keys.

    Skew join optimization only applies if both sides come directly from a shuffle. A plain join
    would reuse the partitioning of an aggregate on either side, but null-safe join keys never do.
    """
    return join_null_safe(rows, lookup, keys, how)


def sample_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_id: str, value: Column
) -> DataFrame:
    """Sample ``rows`` by a hash of ``row_id``, and flag frequent keys as ``_hot``.

    The sampling filter reads only ``row_id``, so Spark pushes it below expensive steps such as
    JSON parsing. By default it keeps no more rows than one shuffle partition would receive.

    Returns:
        One row per sampled key, with ``marks``, a sorted array of ``value`` from its sampled rows,
        and ``first_id``, their minimum ``row_id``. The length of ``marks`` is proportional to the
        key's row count.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(THRESHOLD_SETTING, str(DEFAULT_THRESHOLD)))
    row_hash = F.xxhash64(row_id)
    return (
        rows.filter(F.pmod(row_hash, F.lit(_get_sample_stride(spark))) == 0)
        .select(
            *keys,
            value.alias("_mark"),
            F.col(row_id).alias("_id"),
            row_hash.alias("_draw"),
        )
        .orderBy("_draw")
        .limit(MAX_SAMPLES)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("_mark")).alias("marks"),
            F.min("_id").alias("first_id"),
            F.count("*").alias("_drawn"),
            F.max("_draw").alias("_last_draw"),
        )
        .withColumn("_hot", F.size("marks") >= threshold)
    )


class HotKeys:
    """The hot keys from :func:`sample_hot_keys`, collected once to the driver.

    Holds at most ``MAX_SAMPLES`` sampled values in total regardless of table size, so it is safe
    to collect and broadcast.

    Attributes:
        tasks: The result of :func:`estimate_task_count` for the sample's row count estimate.
    """

    def __init__(self, sampled: DataFrame, keys: Sequence[str]):
        table = sampled.toArrow()
        self.tasks = estimate_task_count(
            sampled.sparkSession, _estimate_row_count(sampled.sparkSession, table)
        )
        table = table.filter(table["_hot"]).drop_columns(
            ["_hot", "_drawn", "_last_draw"]
        )
        self.keys = list(keys)
        self.count = table.num_rows
        self.most_marks = pc.max(pc.list_value_length(table["marks"])).as_py() or 0
        self._spark = sampled.sparkSession
        self._table = table.append_column(
            "hot_key", pa.array(range(self.count), pa.int64())
        )

    @classmethod
    def sample(
        cls, rows: DataFrame, keys: Sequence[str], row_id: str = "seq"
    ) -> "HotKeys":
        """Detect the hot keys in ``rows``. ``row_id`` must be unique within each key."""
        return cls(sample_hot_keys(rows, keys, row_id, F.lit(True)), keys)

    def __bool__(self) -> bool:
        return self.count > 0

    def values(self, column: str) -> list:
        """Return the value of ``column`` for each hot key."""
        return self._table[column].to_pylist()

    def attach(self, rows: DataFrame, **columns: Column) -> DataFrame:
        """Add columns derived from each key's ``marks`` and its sequential index, ``hot_key``.

        The added columns are null for keys that are not hot.
        """
        lookup = self._spark.createDataFrame(self._table).withColumns(columns)
        return join_null_safe(
            rows, F.broadcast(lookup[[*self.keys, *columns]]), self.keys, "left"
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    row_id: str = "seq",
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table using salted, null-safe keys.

    Each hot key is spread over one salt bucket per sampled row, and only the ``lookup`` rows for
    hot keys are replicated per salt. ``how`` must be an inner, left, semi or anti join.
    """
    if not hot_keys:
        return join_null_safe(rows, lookup, hot_keys.keys, how)
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = hot_keys.attach(rows, _salts=F.size("marks")).withColumn(
        "_salt", F.pmod(F.hash(row_id), num_salts)
    )
    replicated = hot_keys.attach(lookup, _salts=F.size("marks")).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = join_null_safe(
        salted, replicated.drop("_salts"), [*hot_keys.keys, "_salt"], how
    )
    return joined.drop("_salts", "_salt")


def _get_sample_stride(spark: SparkSession) -> int:
    return int(
        spark.conf.get(STRIDE_SETTING, str(max(MIN_STRIDE, shuffle_partitions(spark))))
    )


def _estimate_row_count(spark: SparkSession, sample: pa.Table) -> float:
    """Estimate the input row count from the sample.

    A capped sample keeps the smallest hashes, so its largest hash gives the fraction retained.
    """
    stride = _get_sample_stride(spark)
    sample_size = pc.sum(sample["_drawn"]).as_py() or 0
    if sample_size < MAX_SAMPLES:
        return stride * sample_size
    return (
        stride
        * sample_size
        * 2**64
        / (pc.max(sample["_last_draw"]).as_py() + 2**63 + 1)
    )
