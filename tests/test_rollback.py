"""Tests for rolling back the loads of a nightly run."""

import pytest

from tallylake.errors import CountMismatchError
from tallylake.plans.lineage import build_run_lineage
from tallylake.plans.rollback import with_restored_flag, roll_back_night
from tallylake.plans.silver import upsert_silver
from tests.builders import (
    LATER_LOAD_TIMESTAMP,
    NEXT_DAY,
    Folder,
    bronze,
    line,
    silver,
    values,
)
from tests.failures import stop_inside_overwrite

LOAD_DATE = LATER_LOAD_TIMESTAMP.date()
GOOD_ROWS = [
    line(ean_code=1),
    line(ean_code=2, load_timestamp=LATER_LOAD_TIMESTAMP.replace(day=9)),
    line(ean_code=3, date_reported=None),
]
BAD_ROWS = [
    line(
        ean_code=ean_code,
        sale_units=99,
        load_timestamp=LATER_LOAD_TIMESTAMP,
        **overrides
    )
    for ean_code, overrides in {
        1: {},
        2: {},
        4: {},
        5: {"date_reported": NEXT_DAY},
    }.items()
]


@pytest.fixture
def loaded(spark, lake):
    lake.silver.append(silver(spark, line(ean_code=6)))
    lake.bronze.append(bronze(spark, *GOOD_ROWS, *BAD_ROWS))
    upsert_silver(spark, lake.root, "run-1")
    return lake


def assert_rolled_back(spark, lake):
    rows = values(
        with_restored_flag(lake, LOAD_DATE), "ean_code", "sale_units", "restored"
    )
    assert rows == [(1, 2, True), (2, 2, False), (3, 2, False), (6, 2, False)]
    assert values(lake.bronze.read()) == values(bronze(spark, *GOOD_ROWS))
    assert values(lake.withdrawn(LOAD_DATE).bronze.read()) == values(
        bronze(spark, *BAD_ROWS)
    )
    assert (
        lake.bronze.date_folders([NEXT_DAY])
        == lake.silver.date_folders([NEXT_DAY])
        == []
    )


def test_rollback_is_idempotent_and_preserves_unaffected_partitions(spark, loaded):
    null_partition_files = Folder(loaded.root).files("**/*=__*/*")
    counts = roll_back_night(spark, loaded.root, "run-2", LOAD_DATE)
    assert counts == {
        "withdrawn_rows": 4,
        "rewritten_dates": 2,
        "restored": 1,
        "removed": 2,
    }
    assert_rolled_back(spark, loaded)
    assert Folder(loaded.root).files("**/*=__*/*") == null_partition_files != {}

    files_before_rerun = Folder(loaded.root).files("**/part-*")
    assert roll_back_night(spark, loaded.root, "run-3", LOAD_DATE) == counts | {
        "rewritten_dates": 0
    }
    assert Folder(loaded.root).files("**/part-*") == files_before_rerun


@pytest.mark.parametrize("table", ["silver", "bronze"])
def test_interrupted_rollback_completes_on_retry(spark, loaded, table):
    with stop_inside_overwrite(getattr(loaded, table)):
        roll_back_night(spark, loaded.root, "run-2", LOAD_DATE)
    assert roll_back_night(spark, loaded.root, "run-3", LOAD_DATE)["restored"] == 1
    assert_rolled_back(spark, loaded)


def test_lineage_raises_for_rows_without_a_run(loaded):
    with pytest.raises(CountMismatchError):
        build_run_lineage(loaded)
