"""Tests for stored tables and scratch space."""

from collections import Counter
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from shoptrail.operators import merge
from shoptrail.operators.merge import merge_counts, read_counts
from shoptrail.session import settings
from shoptrail.sources import store as store_module
from shoptrail.sources.scratch import (
    leaves_only_its_result,
    materialize,
    materialize_iteration,
    scratch_scope,
    get_shared_folder,
)
from shoptrail.sources.store import NULL_PARTITION, Store, Table
from tests.support.compare import to_tuples
from tests.support.stores import simulate_previous_run

NUMBERS_TABLE = Table("numbers", "id bigint, part int", "part")
NOTES_TABLE = Table("notes", "id bigint")


def numbers(spark, start, stop):
    return spark.range(start, stop).selectExpr("id", "int(nullif(id % 3, 2)) AS part")


def ids(store, table=NUMBERS_TABLE, partitions=None):
    return sorted(row[0] for row in to_tuples(store.read(table, partitions)))


def local(uri):
    return Path(urlparse(uri).path)


def test_writes_become_visible_atomically_on_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write(NUMBERS_TABLE, numbers(spark, 0, 3))
    store.write(NOTES_TABLE, spark.range(1))
    assert ids(store) == ids(Store(spark, str(tmp_path)), NOTES_TABLE) == []

    store.commit(step="first")

    reopened = Store(spark, str(tmp_path))
    assert (ids(reopened), ids(reopened, NOTES_TABLE), reopened.note("step")) == (
        [0, 1, 2],
        [0],
        "first",
    )
    assert ids(reopened, partitions=[NULL_PARTITION]) == [2]


def test_overwrite_replaces_only_named_partitions_without_deleting_files(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.write(NUMBERS_TABLE, numbers(spark, 0, 3))
    store.commit()
    snapshot_df = store.read(NUMBERS_TABLE)

    store.write(NUMBERS_TABLE, numbers(spark, 4, 6), replacing=["0", "1"])
    store.commit()

    assert ids(store) == [2, 4, 5]
    assert snapshot_df.count() == 3
    assert [local(folder).name for folder in store.unused_folders()] == [
        "part=0",
        "part=1",
    ]


def test_partition_is_compacted_after_many_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 2)
    store = Store(spark, str(tmp_path))
    for start in range(0, 15, 3):
        store.write(NUMBERS_TABLE, numbers(spark, start, start + 1))
        store.commit()
    assert ids(store) == [0, 3, 6, 9, 12]
    assert len(store.read(NUMBERS_TABLE).inputFiles()) <= 2


def test_compaction_of_small_appends_skips_large_older_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 3)
    store, files = Store(spark, str(tmp_path)), []
    for start, stop in pairwise([0, *range(9000, 9005)]):
        store.write(NOTES_TABLE, spark.range(start, stop))
        store.commit()
        files.append(set(store.read(NOTES_TABLE).inputFiles()))
    assert ids(store, NOTES_TABLE) == list(range(9004))
    assert files[0] < files[-1] and len(files[-1]) == 3


def test_reclaim_deletes_only_replaced_files_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "GRACE_COMMITS", 1)

    def overwrite_partition(store):
        store.write(NUMBERS_TABLE, numbers(spark, 0, 1), replacing=["0"])
        store.commit()
        return local(store.read(NUMBERS_TABLE).inputFiles()[0])

    with simulate_previous_run():
        files = [overwrite_partition(Store(spark, str(tmp_path)))]
    store = Store(spark, str(tmp_path))
    files += [overwrite_partition(store) for _ in range(3)]
    assert [file.exists() for file in files] == [True, False, True, True]
    store.reclaim()
    assert [file.exists() for file in files] == [True, False, False, True]
    assert [local(folder) for folder in store.unused_folders()] == [files[0].parent]


@pytest.mark.parametrize(
    ("share", "stored_rows"), [(0.5, [2, 3, 2, 4]), (9, [2, 3, 4, 6])]
)
def test_counts_are_independent_of_merge_frequency(
    spark, tmp_path, monkeypatch, share, stored_rows
):
    monkeypatch.setattr(merge, "MAX_CHANGE_SHARE", share)
    table = Table(
        "counts", "key string, count bigint", bucket_by=("key",), counts=("count",)
    )
    with settings(spark, {store_module.BUCKETS_SETTING: 1}):
        store = Store(spark, str(tmp_path))
        expected = Counter()
    batches = [{"a": 1, "b": 2}, {"a": -1}, {"c": 5}, {"b": 1, "c": -5}]
    for batch, expected_row_count in zip(batches, stored_rows):
        deltas_df = spark.createDataFrame(
            pa.table({"key": [*batch], "count": [*batch.values()]})
        )
        merge_counts(store, table, deltas_df)
        store.commit()
        expected.update(batch)
        assert sorted(to_tuples(read_counts(store, table))) == sorted(
            (+expected).items()
        )
        assert store.read(table).count() == expected_row_count


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert Store(spark, str(tmp_path)).note("by") == "first"


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_file = local(materialize(spark.range(1)).inputFiles()[0])
    with scratch_scope():
        scoped_file = local(materialize(spark.range(1)).inputFiles()[0])
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()
    assert local(get_shared_folder(spark)) in set(outer_file.parents) & set(
        scoped_file.parents
    )


def test_iterative_job_retains_only_input_and_result(spark):
    input_df = materialize(spark.range(1))
    scratch_dir = local(input_df.inputFiles()[0]).parents[1]
    initial_folders = set(scratch_dir.iterdir())

    @leaves_only_its_result
    def run_job():
        state_df = materialize(input_df)
        for _ in range(3):
            state_df = materialize_iteration(
                state_df.selectExpr("id + 1 AS id"), state_df
            )
            assert len(set(scratch_dir.iterdir()) - initial_folders) == 1
        return state_df.union(input_df)

    assert sorted(to_tuples(run_job())) == [(0,), (3,)]
    assert len(set(scratch_dir.iterdir()) ^ initial_folders) == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
