"""Tests for atomic table writes, upserts and the shared folder."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from quadrel.frames import create_literal_df
from quadrel.sources import stored
from quadrel.sources.stored import Manifest, StoredTable, UpsertTable
from quadrel.workspace import (
    LOCAL_FOLDER_VARIABLE,
    SHARED_FOLDER_SETTING,
    new_scratch_path,
    get_shared_folder,
)
from tests.support.compare import assert_rows

COLUMNS = {"id": "int", "name": "string"}


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "id int, name string")


def test_appends_match_columns_by_name(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), COLUMNS)
    assert_rows(table.read(), [])
    table.append(rows((1, "a")))
    assert_rows(table.append(rows((2, "b")).select("name", "id")), [(2, "b")])
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), COLUMNS)
    table.replace(rows((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 2"))
    assert_rows(table.read(), [(2, "b")])
    assert_rows(snapshot_df, [(1, "a"), (2, "b")])


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows, write):
    table = StoredTable(spark, str(tmp_path), COLUMNS)
    table.replace(rows((1, "a")))
    with pytest.raises(PySparkException, match="stopped"):
        write(
            table,
            spark.range(8, numPartitions=8).selectExpr(
                "id", "if(id < 7, 'x', raise_error('stopped')) AS name"
            ),
        )
    assert_rows(table.read(), [(1, "a")])


def test_append_is_idempotent_per_batch_id(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), COLUMNS)
    for batch_id in (0, 0, 1, 1):
        table.append(rows((batch_id, "a")), batch_id)
    assert_rows(table.read(), [(0, "a"), (1, "a")])


def test_external_files_are_read_but_never_modified(spark, tmp_path, rows):
    rows((1, "old")).write.parquet(f"{tmp_path}/existing")
    original_files = sorted((tmp_path / "existing").iterdir())
    table = StoredTable(spark, f"{tmp_path}/table", COLUMNS)
    table.adopt(f"{tmp_path}/existing")
    table.append(rows((2, "new")))
    table.adopt(f"{tmp_path}/existing")
    assert_rows(table.read(), [(1, "old"), (2, "new")])
    table.replace(rows())
    assert sorted((tmp_path / "existing").iterdir()) == original_files


def test_upserts_keep_latest_row_per_key_and_are_compacted(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_UPSERT_FOLDERS", 2)
    table = UpsertTable(spark, str(tmp_path), COLUMNS, ["id"])
    expected = {}
    for changes in (
        {1: "a", None: "a"},
        {2: "b", None: "b"},
        {1: None},
        {3: "d", 2: "d"},
    ):
        table.upsert(rows(*changes.items()))
        expected |= changes
        assert_rows(table.read(), expected.items())
        assert len(table.folders()) <= 2


def test_upsert_compaction_does_not_rewrite_older_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_UPSERT_FOLDERS", 3)
    table = UpsertTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    oldest_folders = []
    for i in range(8):
        table.upsert(spark.range(i, i + 2))
        oldest_folders.append(table.folders()[0])
    assert len(set(oldest_folders[2:])) == 1 and len(table.folders()) == 4
    assert_rows(table.read(), [(i,) for i in range(9)])


def test_old_manifests_may_be_expired(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), {"id": "bigint"})
    for i in range(3):
        table.append(spark.range(i, i + 1))
    (tmp_path / "manifests" / "0000000001.json").unlink()
    table.append(spark.range(3, 4))
    assert_rows(table.read(), [(0,), (1,), (2,), (3,)])


def test_concurrent_commit_is_rejected(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    base_snapshot = manifest.read()
    manifest.commit(base_snapshot, writer="first")
    with pytest.raises(FileExistsError):
        manifest.commit(base_snapshot, writer="second")
    assert manifest.read()["writer"] == "first"


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_cluster_requires_shared_folder_setting(monkeypatch):
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "/on/this/machine")
    assert get_shared_folder(make_fake_session("local[2]")) == "/on/this/machine"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_session("yarn"))
