"""Tests that TableStore writes become visible atomically, and only on commit."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import create_df, to_sorted_rows
from tillbook.sources import store as store_module
from tillbook.sources.store import ConcurrentCommitError, TableStore


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path / "my store"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "id int, value string", rows)


def test_multi_table_commit_is_atomic(open_store, pairs):
    writer = open_store()
    writer.replace("first", pairs((1, "a")))
    writer.append("second", pairs((2, "b")))
    assert to_sorted_rows(writer.read("first")) == [(1, "a")]
    assert open_store().names == []

    writer.commit(step=1)
    assert open_store().names == ["first", "second"]
    assert open_store().progress == {"step": 1}


def test_reader_has_snapshot_isolation(open_store, pairs):
    writer = open_store()
    writer.replace("table", pairs((1, "old")))
    writer.commit()
    reader = open_store()
    writer.replace("table", pairs((1, "new")))
    writer.append("table", pairs((2, "more")))
    writer.commit()

    assert to_sorted_rows(reader.read("table")) == [(1, "old")]
    assert to_sorted_rows(open_store().read("table")) == [(1, "new"), (2, "more")]
    assert open_store().unused_folders("table") == reader.folders("table")


def test_rejects_second_concurrent_commit(open_store, pairs):
    first_writer = open_store()
    second_writer = open_store()
    first_writer.replace("table", pairs((1, "first")))
    second_writer.replace("table", pairs((1, "second")))
    first_writer.commit()
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit()
    assert to_sorted_rows(open_store().read("table")) == [(1, "first")]


def test_upserts_overwrite_by_key_and_are_compacted(open_store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 3)
    expected = {}
    for step in range(6):
        store = open_store()
        rows = [(0, f"v{step}"), (step % 4 + 1, None if step == 4 else f"v{step}")]
        store.upsert("table", pairs(*rows), "id")
        store.commit()
        expected.update(rows)
        assert to_sorted_rows(open_store().read("table")) == sorted(expected.items())
        assert len(store.folders("table")) <= 3


def test_tiered_compaction_of_appends_does_not_rewrite_base_data(
    open_store, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    store = open_store()
    store.replace("log", pairs((0, "bulk")))
    base_folders = store.folders("log")
    folder_counts = []
    for step in range(1, 6):
        store.append("log", pairs((step, "added")))
        folder_counts.append(len(store.folders("log")))
    assert folder_counts == [2, 2, 3, 2, 3] and store.folders("log")[:1] == base_folders
    assert to_sorted_rows(store.read("log").select("id")) == list(zip(range(6)))


def test_finds_latest_version_after_old_commits_expire(open_store, tmp_path):
    store = open_store()
    for step in range(3):
        store.commit(step=step)
    (tmp_path / "my store" / "_commits" / "00000001.json").unlink()
    assert open_store().progress == {"step": 2}


def test_direct_parquet_read_does_not_mix_versions(spark, open_store, pairs):
    store = open_store()
    for value in ("old", "new"):
        store.replace("table", pairs((1, value)))
        store.commit()
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{store.location}/table")
    assert to_sorted_rows(spark.read.parquet(*store.folders("table"))) == [(1, "new")]


def test_compaction_preserves_rows_and_keys(open_store, pairs):
    store = open_store()
    for value in ("old", "new"):
        store.append("log", pairs((1, value)))
        store.upsert("latest", pairs((1, value), (2, value)), "id")
    for name in store.names:
        store.compact(name)
        assert len(store.folders(name)) == 1
    assert to_sorted_rows(store.read("log")) == [(1, "new"), (1, "old")]
    assert to_sorted_rows(store.read_keys("latest", pairs((2, None)))) == [(2, "new")]


def test_overwrites_only_selected_partitions(spark, open_store):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    schema = "month date, value int"
    store = open_store()
    original_df = create_df(spark, schema, [(january, 1), (february, 2), (march, 3)])
    store.replace("table", original_df, partition_by=["month"])
    january_folder = store.folders("table")[0]

    updated_df = create_df(spark, schema, [(january, 10), (february, 20)])
    store.replace_partitions("table", updated_df, "month", [february, march])
    assert to_sorted_rows(store.read("table")) == [(january, 1), (february, 20)]
    assert (
        january_folder in store.folders("table")
        and Path(january_folder).name == "month=2024-01-01"
    )
    with pytest.raises(ValueError, match="partitioned"):
        store.compact("table")
