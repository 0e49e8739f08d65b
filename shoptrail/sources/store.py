"""Partitioned Parquet tables with atomic multi-table commits.

Overwriting partitions in place is not crash-safe: a counter update could be applied twice or lost.
Instead, data is written to new directories, and a small commit file then lists the directories that
make up each partition, along with the job's progress metadata (``notes``)::

    <root>/<table>/version=<id>/<column>=<value>/part-*.parquet
    <root>/commits/<number>.json

Until that file exists, readers and restarted jobs see the previous snapshot. A store has a single
writer. A run deletes the superseded directories it wrote itself, and only lists those of other runs.
"""

import copy
import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.session import settings
from shoptrail.sources.files import OwnFolder, SharedPath

BUCKETS_SETTING = "spark.shoptrail.store.buckets"
DEFAULT_BUCKETS = 8

# Spark's directory name for a null partition value. An unpartitioned table has only this partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Once a partition has this many directories, the small ones are compacted into one.
MAX_FOLDERS_PER_PARTITION = 32

# A task writes to this many partitions concurrently. Beyond that, it sorts its rows by partition.
MAX_OPEN_FILES = 40
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A superseded directory is retained for this many commits so that in-flight reads can finish.
GRACE_COMMITS = 10

# This run's writes: store root -> (table, directory) -> (version, last commit that referenced it).
_written_in_this_run: dict[str, dict[tuple[str, str], tuple[OwnFolder, int]]] = {}


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and optional partitioning.

    A table is either partitioned by the date column ``day`` or hash-bucketed on ``bucket_by``.
    Tables with ``counts`` are read and updated through :mod:`shoptrail.operators.merge`.
    """

    name: str
    schema: str
    day: str | None = None
    bucket_by: tuple[str, ...] = ()
    counts: tuple[str, ...] = ()


def collect_partitions(df: DataFrame, column: Column | str) -> set[str]:
    """Collect the distinct partition names, bounded by the number of calendar days or buckets."""
    values = df.select(column).toDF("value").distinct()
    return {
        row[0] for row in values.select(_to_partition_name(F.col("value"))).collect()
    }


class Store:
    """One job's tables and metadata. Reads see the latest commit, not uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = SharedPath(spark, root)
        self._commits = self._root / "commits"
        commit_files = self._commits.names()
        if commit_files:
            self._state = json.loads((self._commits / commit_files[-1]).read_text())
        else:
            num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
            self._state = {
                "number": 0,
                "buckets": num_buckets,
                "notes": {},
                "tables": {},
            }
        self._pending = copy.deepcopy(self._state)
        self._written = _written_in_this_run.setdefault(str(self._root), {})

    def note(self, name: str, default: Any = None) -> Any:
        """Return a committed metadata value, or ``default`` if it is not set."""
        return self._state["notes"].get(name, default)

    def claim(self, job: str) -> None:
        """Register ``job`` as the store's owner, raising ``ValueError`` if another job owns it.

        Otherwise this job would resume from the other job's progress metadata and skip work.
        """
        if self.note("job", job) != job:
            raise ValueError(
                f"{self._root} holds the {self.note('job')}, not the {job}"
            )
        self._pending["notes"]["job"] = job

    def partitions(self, table: Table, min_folders: int = 1) -> set[str]:
        """Return the table's partitions that have at least ``min_folders`` directories."""
        manifest = self._state["tables"].get(table.name, {})
        return {
            partition
            for partition, folders in manifest.items()
            if len(folders) >= min_folders
        }

    def partition_name(self, table: Table) -> Column:
        """Return an expression for the name of the table partition that a row belongs to."""
        return _to_partition_name(
            F.col(table.day) if table.day else self._bucket(table)
        )

    def touched(self, table: Table, df: DataFrame) -> set[str]:
        """Return the table's existing partitions that rows of ``df`` belong to."""
        existing = self.partitions(table)
        return existing and existing & collect_partitions(
            df, self.partition_name(table)
        )

    def folder_sizes(self, table: Table, partition: str) -> list[int]:
        """Return the size in bytes of each of a partition's directories, oldest first."""
        base = self._root / table.name
        return [
            (base / folder).size()
            for folder in self._state["tables"][table.name][partition]
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions of the table, or all partitions by default."""
        folders = [
            folder
            for partition, partition_folders in self._state["tables"]
            .get(table.name, {})
            .items()
            if partitions is None or partition in partitions
            for folder in partition_folders
        ]
        return self._read_folders(table, folders)

    def load(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, shuffling only if a task would write too many files.

        For a date-partitioned table this check needs an extra scan, so ``df`` should be cheap to read.
        """
        files_per_task = self._state["buckets"] if table.bucket_by else 1
        if table.day:
            task_days = df.select(
                F.spark_partition_id().alias("task"), table.day
            ).distinct()
            files_per_task = (
                task_days.groupBy("task").count().agg(F.max("count")).first()[0] or 0
            )
        if files_per_task > MAX_OPEN_FILES:
            self.write(table, df, self.partitions(table))
        else:
            self.write(table, self.read(table, ()), self.partitions(table), arranged=df)

    def write(
        self,
        table: Table,
        df: DataFrame,
        replacing: Collection[str] = (),
        arranged: DataFrame | None = None,
    ) -> None:
        """Append ``df`` to the table, overwriting the partitions in ``replacing``.

        ``arranged`` rows are also appended, but skip the shuffle by partition. Rows read directly
        from the table's files, for example, are already partitioned.

        Write a table at most once per commit. Other partitions keep their rows.
        """
        partitions = self._pending["tables"].setdefault(table.name, {})
        folders_to_compact = [
            folder
            for partition in self.partitions(
                table, MAX_FOLDERS_PER_PARTITION
            ).difference(replacing)
            for folder in self._detach_small_folders(table, partition)
        ]
        df = df.to(StructType.fromDDL(table.schema))
        if folders_to_compact:
            df = df.unionByName(self._read_folders(table, folders_to_compact))
        new_folders = self._write_version(table, df, arranged)
        for partition in replacing:
            partitions.pop(partition, None)
        for partition, folder in new_folders.items():
            partitions.setdefault(partition, []).append(folder)

    def commit(self, **notes: Any) -> None:
        """Atomically commit all pending writes, along with the metadata in ``notes``."""
        self._pending["number"] += 1
        self._pending["notes"].update(notes)
        commit_path = self._commits / f"{self._pending['number']:012d}.json"
        commit_path.publish_text(
            json.dumps(self._pending), self._commits / f".{uuid.uuid4().hex}"
        )
        self._state = copy.deepcopy(self._pending)
        self.reclaim(GRACE_COMMITS)

    def reclaim(self, grace_commits: int = 0) -> None:
        """Delete this run's directories once unreferenced for more than ``grace_commits`` commits."""
        commit_number = self._state["number"]
        referenced = {name: self._used_folders(name) for name in self._state["tables"]}
        for (name, folder), (version, last_referenced) in list(self._written.items()):
            if folder in referenced.get(name, ()):
                self._written[name, folder] = version, commit_number
            elif commit_number - last_referenced > grace_commits:
                version.remove(folder.partition("/")[2])
                if not version.path.names():
                    version.remove()
                del self._written[name, folder]

    def unused_folders(self) -> list[str]:
        """List directories not in the latest commit: superseded, or orphaned by an interrupted run.

        They are safe to delete while no job is writing and no reader is using an older commit.
        """
        unused = []
        for name in self._state["tables"]:
            referenced = self._used_folders(name)
            base = self._root / name
            for version in base.names():
                subdirs = [
                    f"{version}/{entry}"
                    for entry in (base / version).names()
                    if "=" in entry
                ]
                unused += [
                    f"{base}/{path}"
                    for path in subdirs or [version]
                    if path not in referenced
                ]
        return unused

    def _used_folders(self, name: str) -> set[str]:
        partitions = self._state["tables"].get(name, {})
        return {folder for folders in partitions.values() for folder in folders}

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        schema = StructType.fromDDL(table.schema)
        if not folders:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            # The optimizer recognizes this form as an empty relation and eliminates joins with it.
            return self.spark.range(1).select(*null_cols).filter(F.lit(False))
        base = f"{self._root}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", base)
        return reader.parquet(*(f"{base}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _detach_small_folders(self, table: Table, partition: str) -> list[str]:
        """Remove a partition's small directories from the pending commit and return them to compact.

        Leading directories larger than all newer ones combined are kept to limit write amplification.
        """
        sizes = self.folder_sizes(table, partition)
        manifest = self._pending["tables"][table.name]
        cutoff = 0
        while cutoff < len(sizes) // 2 and sizes[cutoff] > sum(sizes[cutoff + 1 :]):
            cutoff += 1
        manifest[partition], to_compact = (
            manifest[partition][:cutoff],
            manifest[partition][cutoff:],
        )
        return to_compact

    def _bucket(self, table: Table) -> Column:
        return F.pmod(F.hash(*table.bucket_by), F.lit(self._state["buckets"]))

    def _write_version(
        self, table: Table, df: DataFrame, arranged: DataFrame | None
    ) -> dict[str, str]:
        commit_number = self._state["number"]
        version = OwnFolder(self._root / table.name, f"version=v{commit_number + 1}")
        bucket_cols = {}
        partition_cols = [table.day] if table.day else []
        if table.bucket_by:
            bucket_cols = {"bucket": self._bucket(table)}
            partition_cols = ["bucket"]
        df = df.withColumns(bucket_cols).hint("rebalance", *partition_cols)
        if arranged is not None:
            arranged = arranged.to(StructType.fromDDL(table.schema))
            df = df.unionByName(arranged.withColumns(bucket_cols))
        with settings(df.sparkSession, {_OPEN_FILES_SETTING: MAX_OPEN_FILES}):
            df.write.parquet(
                str(version.path),
                partitionBy=partition_cols or None,
                compression="zstd",
            )
        new_folders = {NULL_PARTITION: version.name}
        if partition_cols:
            names = version.path.names()
            new_folders = {
                name.partition("=")[2]: f"{version.name}/{name}" for name in names
            }
        if not new_folders:
            version.remove()
        self._written |= {
            (table.name, folder): (version, commit_number)
            for folder in new_folders.values()
        }
        return new_folders


def _to_partition_name(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))
