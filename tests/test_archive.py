"""Tests for archiving and restoring files."""

import pytest

from tallylake.errors import FileTransferError
from tallylake.plans.archive import archive_inputs, restore_csv_files
from tallylake.sources.store import FileStore
from tests.builders import DAY, NEXT_DAY, values

ARCHIVED_PATH = "archive_transformed/2026-02-01/arvenq/a.csv"
PENDING_PATH = "transformed/arvenq/a.csv"


def test_archive_is_idempotent_and_moves_only_input_files(spark, store):
    ignored = {"landing/loose.xlsx": b"1", "landing/V/notes.txt": b"2"}
    store.put(
        {
            **ignored,
            "landing/É V/old/_b.XLS": b"",
            PENDING_PATH: b"new",
            ARCHIVED_PATH: b"old",
        }
    )
    counts = archive_inputs(spark, store.root, DAY).counts
    moved = {"archive_landing/2026-02-01/É V/_b.XLS": b"", ARCHIVED_PATH: b"new"}
    assert store.files() == ignored | moved
    assert (
        counts["landing.listed"],
        counts["transformed.moved"],
        counts["errors"],
    ) == (2, 1, 0)
    assert values(archive_inputs(spark, store.root, DAY).outcomes, "status") == [
        "skipped"
    ]


def test_skip_existing_preserves_source_and_archived_copy(spark, store):
    store.put({PENDING_PATH: b"new", ARCHIVED_PATH: b"old"})
    archive_inputs(spark, store.root, DAY, skip_existing=True)
    assert store.files() == {PENDING_PATH: b"new", ARCHIVED_PATH: b"old"}


def test_archive_filters_files_by_run_date(spark, store):
    store.put(
        {
            "transformed/20260202/a_20260201.csv": b"",
            "transformed/x/a_20260202.csv": b"",
        }
    )
    archive_inputs(spark, store.root, DAY, run_date=NEXT_DAY)
    assert list(store.files("transformed/*/*")) == [
        "transformed/20260202/a_20260201.csv"
    ]


def test_failed_move_preserves_source_and_raises_after_remaining_moves(spark, store):
    store.put(
        {
            PENDING_PATH: b"1",
            "transformed/arvenq/b.csv": b"2",
            f"{ARCHIVED_PATH}/in the way": b"",
        }
    )
    with pytest.raises(FileTransferError):
        archive_inputs(spark, store.root, DAY)
    assert store.files("transformed/*/*") == {PENDING_PATH: b"1"}


def test_move_is_idempotent_and_rejects_path_traversal(spark, store):
    store.put({PENDING_PATH: b"1", "b": b"2"})
    moves_df = spark.createDataFrame(
        [(PENDING_PATH, ARCHIVED_PATH), ("b", "../b")], ["file_path", "to"]
    )
    for _ in range(2):
        failed_df = (
            FileStore(spark, store.root)
            .move(moves_df, "to")
            .filter("error IS NOT NULL")
        )
        assert values(failed_df, "file_path") == ["b"]
    assert store.files() == {ARCHIVED_PATH: b"1", "b": b"2"}


def test_restore_uses_latest_copy_without_overwriting(spark, store):
    initial_files = {
        ARCHIVED_PATH: b"old",
        "archive_transformed/2026-02-02/arvenq/a.csv": b"new",
        "archive_transformed/2026-02-02/arvenq/b.csv": b"archived",
        "transformed/arvenq/b.csv": b"waiting",
    }
    store.put(initial_files)
    counts = restore_csv_files(spark, store.root).counts
    assert counts == {"restored": 1, "occupied": 1, "errors": 0}
    assert store.files() == initial_files | {PENDING_PATH: b"new"}
