from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from milepost.runtime.filesystem import FileSystemPath
from milepost.runtime.scratch import (
    scratch_path,
    scratch_scope,
    get_shared_folder,
    stage,
)
from milepost.runtime.threads import map_concurrently
from milepost.sinks.store import Transaction
from tests.builders import make_string_df, collect_sorted_tuples


def commit(store, **tables):
    with store.transaction() as txn:
        for name, df in tables.items():
            txn.replace(name, df)
        txn.commit()


def test_commit_updates_tables_atomically(spark, store):
    commit(store, a=spark.range(1), b=spark.range(1))
    previous_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.replace("a", spark.range(5, 7))
        txn.append("b", spark.range(8, 9), key="id")
        assert collect_sorted_tuples(txn.read("b")) == [(0,), (8,)]
        assert (
            collect_sorted_tuples(store.read("a"))
            == collect_sorted_tuples(store.read("b"))
            == [(0,)]
        )
        txn.commit()
    assert collect_sorted_tuples(store.read("a")) == [(5,), (6,)]
    assert store.snapshot().next_key("b") == 9
    assert collect_sorted_tuples(previous_snapshot.read("a")) == [(0,)]
    assert store.superseded_folders() == [
        f"{store.root}/{previous_snapshot.tables['a'].folders[0]}"
    ]


def test_failed_transaction_cleans_up_written_files(spark, store):
    commit(store, a=spark.range(1))
    files_before = set(Path(store.root).rglob("*"))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.replace("a", spark.range(5))
        txn.marks["progress"] = 1 / 0
    assert set(Path(store.root).rglob("*")) == files_before


def test_abandoned_transaction_is_not_visible_to_readers(spark, store):
    commit(store, a=spark.range(1))
    Transaction(spark, store.root).append("a", spark.range(5))
    assert collect_sorted_tuples(store.read("a")) == [(0,)]
    assert len(store.superseded_folders()) == 1


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with store.transaction() as stale_txn:
        stale_txn.replace("a", spark.range(1))
        commit(store, a=spark.range(2))
        with pytest.raises(FileExistsError):
            stale_txn.commit()
    assert store.read("a").count() == 2


def test_snapshot_reflects_latest_commit(store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.marks["number"] = version
            txn.commit()
        assert (store.snapshot().version, store.snapshot().marks) == (
            version,
            {"number": version},
        )


def test_rows_are_appended_by_column_name(spark, store):
    commit(store, t=make_string_df(spark, a=["1"], b=["2"]))
    with store.transaction() as txn:
        txn.append("t", make_string_df(spark, b=["4"], a=["3"]))
        txn.commit()
    assert collect_sorted_tuples(store.read("t")) == [("1", "2"), ("3", "4")]
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_compaction_preserves_rows_and_key_sequence(spark, store):
    with store.transaction() as txn:
        for start in (0, 5):
            txn.append("t", spark.range(start, start + 5), key="id")
        txn.commit()
    store.compact(max_folders=1)
    assert len(store.snapshot().tables["t"].folders) == 1
    assert (store.read("t").count(), store.snapshot().next_key("t")) == (10, 10)


def test_scratch_space_uses_shared_folder_and_is_cleaned_up_on_scope_exit(spark):
    assert scratch_path(spark, "x").startswith(get_shared_folder(spark).rstrip("/"))
    outer_df = stage(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = map_concurrently(spark, stage, [spark.range(3)])
        staged_file = FileSystemPath(spark, scoped_df.inputFiles()[0])
        assert staged_file.exists()
    assert not staged_file.exists()
    assert outer_df.count() == 3


def test_get_shared_folder_raises_when_unconfigured_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
