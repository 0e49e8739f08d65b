"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached on executors, so they survive
executor loss. Each application uses its own subdirectory, which is deleted on exit.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.files import OwnFolder, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, OwnFolder] = {}
_table_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    local_dir = OwnFolder(
        SharedPath(spark, f"file://{tempfile.gettempdir()}"), "shoptrail"
    )
    sc.setCheckpointDir(str(local_dir.remove_on_exit().path))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the current scope (or else the application) exits."""
    return str(_create_scratch_folder(spark, prefix).path)


@contextmanager
def scratch_scope() -> Iterator[list[OwnFolder]]:
    """Delete the block's scratch tables on exit so that they do not accumulate in long runs."""
    folders: list[OwnFolder] = []
    token = _scope.set(folders)
    try:
        yield folders
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def leaves_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-pass job to materialize its result and delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as folders:
            result = job(*args, **kwargs)
            if _table_folders.get(result) not in folders:
                result = materialize(result)
            folders.remove(_table_folders[result])
        _add_to_scope(_table_folders[result])
        return result

    return wrapper


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table to compute them once and truncate their lineage.

    Downstream reads get column pruning, and the planner gets accurate size statistics, so it
    broadcasts the table only when it really is small. The table is read back with ``spark``, which
    defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    folder = _create_scratch_folder(spark, "table")
    rows.write.parquet(str(folder.path))
    materialized_df = spark.read.schema(rows.schema).parquet(str(folder.path))
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize_iteration(rows: DataFrame, *superseded: DataFrame) -> DataFrame:
    """Call :func:`materialize`, then delete any scratch tables backing ``superseded``."""
    materialized_df = materialize(rows)
    for previous_df in superseded:
        if folder := _table_folders.pop(previous_df, None):
            folder.remove()
    return materialized_df


def _create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        checkpoint_dir = SharedPath(spark, get_shared_folder(spark))
        _application_folders[app_id] = OwnFolder(
            checkpoint_dir, "shoptrail"
        ).remove_on_exit()
    folder = OwnFolder(_application_folders[app_id].path, prefix)
    _add_to_scope(folder)
    return folder


def _add_to_scope(folder: OwnFolder) -> None:
    if (folders := _scope.get()) is not None:
        folders.append(folder)
