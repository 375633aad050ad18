"""Tests for table publishing: commit visibility, write modes, and file retention."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from depthline.session import RETENTION_SECONDS, TABLE_FOLDERS
from depthline.sources.store import Store, publish
from tests.support import get_sorted_rows, create_session


def make_versioned_df(spark, *rows):
    columns = [pa.array([row[index] for row in rows], pa.int64()) for index in range(3)]
    return spark.createDataFrame(pa.table(columns, names=["key", "version", "value"]))


def test_commit_is_atomic_across_tables(spark, tmp_path):
    writer = Store(spark, tmp_path)
    writer.replace("a", make_versioned_df(spark, (1, 1, 1)))
    writer.commit()
    old_reader = Store(spark, tmp_path)
    writer.replace("a", make_versioned_df(spark, (2, 2, 2)))
    writer.append("b", make_versioned_df(spark, (3, 3, 3)))
    assert Store(spark, tmp_path).names() == ["a"]

    writer.commit()
    new_reader = Store(spark, tmp_path)
    assert get_sorted_rows(old_reader.read("a")) == [(1, 1, 1)]
    assert (
        get_sorted_rows(new_reader.read("a")),
        get_sorted_rows(new_reader.read("b")),
    ) == ([(2, 2, 2)], [(3, 3, 3)])


def test_out_of_order_upserts_keep_latest_row_per_key(spark, tmp_path):
    rng = Random(0)
    store, latest_by_key = (
        Store(create_session(spark, {TABLE_FOLDERS: 3}), tmp_path),
        {},
    )
    for version in rng.sample(range(10), 10):
        rows = [
            (key, version, rng.choice((None, 1, 2)))
            for key in rng.sample(range(20), rng.randrange(12))
        ]
        store.upsert(
            "t",
            make_versioned_df(spark, *rows),
            ["key"],
            "version",
            "value IS NOT NULL",
        )
        latest_by_key |= {
            row[0]: row
            for row in rows
            if version > latest_by_key.get(row[0], (0, -1))[1]
        }
        assert get_sorted_rows(store.read("t")) == sorted(
            row for row in latest_by_key.values() if row[2] is not None
        )
        assert len(store.folders("t")) <= 3


def test_compaction_preserves_all_appended_rows(spark, tmp_path):
    store = Store(create_session(spark, {TABLE_FOLDERS: 2}), tmp_path)
    for version in range(5):
        assert get_sorted_rows(
            store.append("t", make_versioned_df(spark, (1, version // 2, 1)))
        ) == [(1, version // 2, 1)]
    assert get_sorted_rows(store.read("t"), "version") == [(0,), (0,), (1,), (1,), (2,)]


def test_only_written_partitions_are_replaced(spark, tmp_path):
    store = Store(create_session(spark, {RETENTION_SECONDS: 0}), tmp_path)
    for rows in ([], [(1, 1, 10), (2, 1, 20)], [(2, 2, 21), (3, 2, 30)], []):
        store.replace_partitions("t", make_versioned_df(spark, *rows), "key")
        store.commit()
    assert get_sorted_rows(Store(spark, tmp_path).read("t")) == [
        (1, 1, 10),
        (2, 2, 21),
        (3, 2, 30),
    ]


@pytest.mark.parametrize(
    ("seconds", "kept"),
    [(0, [True, False, False, True]), (600, [True, True, True, True])],
)
def test_run_deletes_only_its_own_expired_files(spark, tmp_path, seconds, kept):
    publish(make_versioned_df(spark, (0, 0, 0)), tmp_path, "t")
    store = Store(create_session(spark, {RETENTION_SECONDS: seconds}), tmp_path)
    folders = store.folders("t")
    for version in range(1, 4):
        store.replace("t", make_versioned_df(spark, (0, version, 0)))
        store.commit()
        folders += store.folders("t")
    assert [Path(folder).exists() for folder in folders] == kept
    assert get_sorted_rows(Store(spark, tmp_path).read("t")) == [(0, 3, 0)]


def test_expired_files_from_previous_runs_are_listed(spark, tmp_path):
    publish(make_versioned_df(spark, (0, 0, 0)), tmp_path, "unchanged")
    folders = []
    for version in range(3):
        publish(make_versioned_df(spark, (0, version, 0)), tmp_path, "t")
        folders += Store(spark, tmp_path).folders("t")
    assert Store(spark, tmp_path).expired() == []
    version_paths = [str(path) for path in sorted(tmp_path.glob("_versions/[0-9]*"))]
    assert Store(create_session(spark, {RETENTION_SECONDS: 0}), tmp_path).expired() == [
        *folders[:2],
        *version_paths[:3],
    ]


def test_revise_replaces_group_rows_from_cutoff_across_compactions(spark, tmp_path):
    rng, expected = Random(0), [
        (key, version, -1) for key in range(3) for version in range(200)
    ]
    store = Store(create_session(spark, {TABLE_FOLDERS: 3}), tmp_path)
    store.revise("t", make_versioned_df(spark, *expected), None, "key", "version")
    for value in range(6):
        key, start_version = rng.randrange(3), rng.randrange(200)
        rows = [(key, start_version + n, value) for n in range(value % 3)]
        store.revise(
            "t",
            make_versioned_df(spark, *rows),
            make_versioned_df(spark, (key, start_version, 0)).drop("value"),
            "key",
            "version",
        )
        store.commit()
        expected = sorted(
            rows + [row for row in expected if row[0] != key or row[1] < start_version]
        )
        assert get_sorted_rows(store.read("t")) == expected


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_unknown_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(KeyError, match="no table 'quotes'"):
        Store(spark, tmp_path).read("quotes")
