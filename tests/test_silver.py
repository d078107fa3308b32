"""Tests for silver deduplication and the date partitions each job rewrites."""

import pytest

from tallylake.errors import JobError, NoInputError
from tallylake.plans.history import change_feed, read_silver_as_of, version_history
from tallylake.plans.silver import (
    SilverRules,
    build_silver,
    merge_into_silver,
    silver_rows,
    upsert_silver,
    write_silver,
)
from tallylake.schemas import BRAND_KEY, INT, LONG, TIMESTAMP_NTZ, make_schema
from tests.builders import (
    DAY,
    LATER_LOAD_TIMESTAMP,
    LOAD_TIMESTAMP,
    NEXT_DAY,
    Folder,
    bronze,
    line,
    silver,
    values,
    write_table,
)
from tests.failures import stop_inside_overwrite


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        (
            {"file_name": "z.csv", "brand": "Z"},
            {"load_timestamp": LATER_LOAD_TIMESTAMP, "model": None},
        ),
        ({"file_name": "Z.csv", "brand": "Z"}, {"file_name": "a.csv"}),
        ({"brand": "\uffff"}, {"brand": "😀"}),
        ({"store_code": None, "price": None}, {"store_code": None, "price": -1}),
    ],
)
def test_deduplication_keeps_highest_ranked_row_intact(spark, loser, winner):
    deduplicated_df = silver_rows(
        bronze(spark, line(**loser), line(**winner), line(**loser))
    )
    assert values(deduplicated_df) == values(silver(spark, line(**winner)))


def test_brands_share_barcode_only_when_key_includes_brand(spark):
    bronze_df = bronze(spark, line(), line(brand="Belquo"))
    assert values(silver_rows(bronze_df), "brand") == ["Belquo"]
    assert values(silver_rows(bronze_df, SilverRules(BRAND_KEY)), "brand") == [
        "Arvenq",
        "Belquo",
    ]


def test_key_must_include_date_column():
    with pytest.raises(ValueError):
        SilverRules(["store_code"])


def test_cleaning_normalizes_keys_before_deduplication(spark):
    bronze_df = bronze(
        spark, line(), line(distributor_code=" vlddst01\u200b", sale_units=3)
    )
    cleaned_df = silver_rows(bronze_df, SilverRules(clean=True))
    assert values(cleaned_df, "market_code", "sale_units") == [("VLD", 3)]


def test_rows_missing_from_resent_file_are_deleted(spark, lake):
    bronze_df = bronze(
        spark,
        line(ean_code=1),
        line(ean_code=2),
        line(ean_code=1, load_timestamp=LATER_LOAD_TIMESTAMP),
    )
    counts = write_silver(bronze_df, lake.silver, SilverRules(whole_files=True))
    assert counts == {"rows": 1, "bronze_rows": 3, "withdrawn_keys": 1}
    assert values(lake.silver.read(), "ean_code") == [1]


def test_brand_folders_with_different_schemas_are_unioned_by_name(spark, lake):
    lake.bronze.append(bronze(spark, line()))
    partition_dir = (
        Folder(lake.bronze.path).path / f"brand_folder=belquo/date_reported={DAY}"
    )
    partition_dir.mkdir(parents=True)
    legacy_schema = make_schema(price=INT, load_timestamp=TIMESTAMP_NTZ, ean_code=LONG)
    write_table(
        partition_dir / "part-0.parquet", legacy_schema, [line(ean_code=1, price=5)]
    )
    assert build_silver(spark, lake.root, "run-1")["rows"] == 2
    assert values(lake.silver.read(), "price", "model") == [(100, "Brisa 1"), (5, None)]


def test_external_bronze_is_conformed_and_missing_brands_are_skipped(
    spark, lake, tmp_path
):
    columns_by_brand = {
        "first": f"1L EAN_code, '12.0' Price, timestamp'{LOAD_TIMESTAMP}Z' load_timestamp",
        "second": f"2 ean_code, 3000000000L price, timestamp_ntz'{LATER_LOAD_TIMESTAMP}' load_timestamp, 0 extra",
    }
    for brand, columns in columns_by_brand.items():
        df = spark.sql(
            f"SELECT {columns}, explode(array('{DAY}', '{NEXT_DAY}')) date_reported"
        )
        df.write.partitionBy("date_reported").parquet(f"{tmp_path}/{brand}")
    folders = [f"{tmp_path}/{brand}" for brand in (*columns_by_brand, "missing")]
    build_silver(spark, lake.root, "run-1", DAY, brand_folders=folders)
    actual = values(
        lake.silver.read(), "ean_code", "price", "load_timestamp", "date_reported"
    )
    assert actual == [
        (1, 12, LOAD_TIMESTAMP, DAY),
        (2, None, LATER_LOAD_TIMESTAMP, DAY),
    ]
    with pytest.raises(NoInputError):
        build_silver(spark, lake.root, "run-2", brand_folders=folders[2:])


def test_daily_load_overwrites_one_partition_or_fails_before_writing(spark, lake):
    existing_rows = [
        line(ean_code=1, date_reported=day) for day in (DAY, NEXT_DAY, None)
    ]
    lake.silver.append(silver(spark, *existing_rows))
    files_before = Folder(lake.silver.path).files("*/part-*")
    with pytest.raises(NoInputError):
        build_silver(spark, lake.root, "run-1", DAY)
    assert Folder(lake.silver.path).files("*/part-*") == files_before

    lake.bronze.append(
        bronze(spark, *[line(ean_code=2)] * 2, line(date_reported=NEXT_DAY))
    )
    counts = build_silver(spark, lake.root, "run-2", DAY)
    assert (counts["bronze_rows"], counts["rows"]) == (2, 1)
    assert values(lake.silver.read([DAY]), "ean_code") == [2]
    assert (
        len(Folder(lake.silver.path).files("*/part-*").items() & files_before.items())
        == 2
    )


def test_upsert_reports_key_counts_and_is_idempotent(spark, lake):
    newer_row = line(ean_code=2, load_timestamp=LATER_LOAD_TIMESTAMP)
    next_day_row = line(date_reported=NEXT_DAY)
    lake.silver.append(silver(spark, line(ean_code=1), newer_row, next_day_row))
    next_day_files = Folder(lake.silver.path).files(f"date_reported={NEXT_DAY}/*")
    changes = [
        line(ean_code=1, load_timestamp=LATER_LOAD_TIMESTAMP),
        line(date_reported=None),
    ]
    incoming_df = bronze(spark, *changes, line(ean_code=2, sale_units=9))

    for expected in [(1, 1, 2), (0, 0, 4)]:
        counts = upsert_silver(spark, lake.root, "run-1", incoming_df).counts
        assert (counts["inserted"], counts["replaced"], counts["untouched"]) == expected
        assert values(lake.silver.read()) == values(
            silver(spark, *changes, newer_row, next_day_row)
        )
    assert (
        Folder(lake.silver.path).files(f"date_reported={NEXT_DAY}/*") == next_day_files
    )


def test_merge_interrupted_during_overwrite_preserves_existing_rows(spark, lake):
    lake.silver.append(silver(spark, line(ean_code=1)))
    with stop_inside_overwrite(lake.silver):
        merge_into_silver(bronze(spark, line(ean_code=2)), lake.silver)
    with pytest.raises(JobError, match="rewrite"):
        lake.silver.read()
    merge_into_silver(bronze(spark, line(ean_code=2)), lake.silver)
    assert values(lake.silver.read(), "ean_code") == [1, 2]


def test_change_feed_ignores_load_timestamp_only_changes(spark):
    existing_df = silver(spark, line(ean_code=1), line(ean_code=2))
    resent = [line(ean_code=1), line(ean_code=2, price=None), line(ean_code=3)]
    feed_df = change_feed(
        existing_df,
        bronze(
            spark, *[row | {"load_timestamp": LATER_LOAD_TIMESTAMP} for row in resent]
        ),
    )
    changes = values(feed_df, "ean_code", "change_type", "old_price", "new_price")
    assert changes == [(2, "update", 100, None), (3, "insert", None, 100)]


def test_version_history_is_consistent_with_as_of_read(spark):
    timestamps = [LOAD_TIMESTAMP.replace(day=day) for day in (3, 4, 5, 6)]
    loads = [
        line(price=price, load_timestamp=ts)
        for price, ts in zip([1, 1, 2, 1], timestamps)
    ]
    bronze_df = bronze(spark, *loads)
    assert values(
        version_history(bronze_df), "version_num", "price", "valid_from", "valid_to"
    ) == [
        (1, 1, timestamps[0], timestamps[2]),
        (2, 2, timestamps[2], timestamps[3]),
        (3, 1, timestamps[3], None),
    ]
    existing_df = silver(
        spark, line(ean_code=1, price=7), line(ean_code=2, load_timestamp=timestamps[3])
    )
    assert values(
        read_silver_as_of(timestamps[2], bronze_df, existing_df), "price"
    ) == [2, 7]
