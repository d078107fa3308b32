"""Tests that failed, interrupted or retried table writes never lose or duplicate rows."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, raise_error

from tallylake.errors import CountMismatchError, JobError
from tallylake.operators.layout import as_they_are
from tallylake.plans.compaction import compact
from tallylake.schemas import SILVER_SCHEMA
from tallylake.sources.filesystem import HadoopPath
from tallylake.sources.tables import PublishedTable, Table
from tests.builders import DAY, NEXT_DAY, Folder, bronze, line, silver, values
from tests.failures import SimulatedCrash, stop_inside_overwrite


def test_missing_table_or_partition_reads_as_empty(lake):
    assert lake.bronze.read().count() == lake.bronze.read([DAY]).count() == 0
    assert compact(lake.bronze)["partitions"] == 0


def test_read_by_date_prunes_other_partitions(spark, lake):
    days = [DAY, NEXT_DAY, None]
    lake.silver.append(silver(spark, *[line(date_reported=day) for day in days]))
    pruned_df = lake.silver.read([DAY, None])
    assert values(pruned_df, "date_reported") == [None, DAY]
    assert len(pruned_df.inputFiles()) == 2


def test_retried_task_output_is_written_and_counted_once(spark, lake):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    df = silver(spark, *[line(ean_code=i) for i in range(20)])
    assert lake.silver.append(df.mapInArrow(fail_once, SILVER_SCHEMA), as_they_are) == {
        "rows": 20
    }
    assert lake.silver.read().count() == 20


def test_append_once_resumes_after_crash_and_ignores_replays(spark, lake, monkeypatch):
    df = silver(spark, line(), line(date_reported=None))
    original_move_to = HadoopPath.move_to

    def move_then_crash(source, target):
        original_move_to(source, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopPath, "move_to", move_then_crash)
        lake.silver.append_once(df, "batch-1")
    for token, expected in [("batch-1", 2), ("batch-1", 2), ("batch-2", 4)]:
        lake.silver.append_once(df, token)
        assert lake.silver.read().count() == expected


def test_failed_publish_keeps_previous_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), spark.range(1).schema)
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).filter(raise_error(lit("disk full")).isNull()), as_they_are
        )
    assert table.read().count() == 3
    table.replace(spark.range(0))
    assert table.read().count() == 0


@pytest.fixture
def fragmented(spark, lake):
    for _ in range(3):
        lake.bronze.append(bronze(spark, line(), line(), line(date_reported=None)))
    lake.bronze.append(bronze(spark, line(brand_folder="007")))
    return lake.bronze


def test_compaction_rewrites_only_fragmented_partitions(fragmented):
    folder = Folder(fragmented.path)
    rows_before = values(fragmented.read())
    unfragmented_files = folder.files("brand_folder=007/*/part-*")
    assert compact(fragmented) == {"partitions": 2, "files_replaced": 6, "rows": 9}
    assert values(fragmented.read()) == rows_before
    assert len(folder.files("*/*/part-*")) == 3
    assert folder.files("brand_folder=007/*/part-*") == unfragmented_files
    assert compact(fragmented)["partitions"] == 0


def test_compaction_evenly_splits_large_partition_of_identical_rows(spark, lake):
    for _ in range(3):
        bronze_df = bronze(spark, *[line(brand_folder="007")] * 200)
        lake.bronze.append(bronze_df, lambda df: df.repartition(4))
    total_bytes = sum(map(len, Folder(lake.bronze.path).files("*/*/part-*").values()))
    compact(lake.bronze, total_bytes // 3 + 1)
    rows_per_file_df = lake.bronze.read().groupBy("_metadata.file_name").count()
    assert [150 < count < 250 for count in values(rows_per_file_df, "count")] == [
        True
    ] * 3


def test_interrupted_compaction_loses_no_rows_when_append_precedes_retry(
    spark, fragmented
):
    with stop_inside_overwrite(fragmented):
        compact(fragmented)
    with pytest.raises(JobError, match="rewrite"):
        fragmented.read()
    fragmented.append(bronze(spark, line()))
    compact(fragmented)
    assert fragmented.read().count() == 11


def test_compaction_keeps_original_files_on_row_count_mismatch(fragmented, monkeypatch):
    files_before = Folder(fragmented.path).files("*/*/part-*")
    original_overwrite = Table.overwrite
    monkeypatch.setattr(
        Table, "overwrite", lambda table, df, _: original_overwrite(table, df.limit(8))
    )
    with pytest.raises(CountMismatchError):
        compact(fragmented)
    fragmented.recover()
    assert Folder(fragmented.path).files("*/*/part-*") == files_before


def test_completed_rewrite_cleans_up_staging_files(fragmented):
    compact(fragmented)
    assert not any(Path(fragmented.path, "_rewrites").iterdir())


def test_rewrite_backs_up_other_writers_files_and_deletes_only_its_own(spark, lake):
    lake.silver.append(silver(spark, line(price=0)))
    writer = lake.silver
    for price in (1, 2, 3):
        writer.rewrite_partitions(silver(spark, line(price=price)))
    assert values(writer.read(), "price") == [3]
    (backup_dir,) = Path(writer.path, "_replaced").iterdir()
    assert values(spark.read.parquet(str(backup_dir)), "price") == [0]


def test_recovery_completes_partially_copied_partition(spark, lake):
    lake.silver.append(silver(spark, line(price=0)))
    replacement_df = silver(spark, *[line(price=price) for price in range(1, 9)])
    with stop_inside_overwrite(lake.silver):
        lake.silver.rewrite_partitions(replacement_df, lambda df: df.repartition(4))
    staged_path, content = (
        Folder(lake.silver.path).files("_rewrites/*/rows/*/part-*").popitem()
    )
    Folder(lake.silver.path).put({staged_path.partition("/rows/")[2]: content})
    lake.silver.recover()
    assert values(lake.silver.read(), "price") == list(range(1, 9))
