"""Tests that streams produce the same tables despite late data, replays and restarts."""

import datetime as dt
import os
import random
import time
from pathlib import Path

import pytest

from tallylake.functions.dates import utc_now
from tallylake.plans.dimensions import read_dimensions
from tallylake.plans.gold import gold_stream_table
from tallylake.schemas import LISTING_SCHEMA, LONG, make_schema
from tallylake.scratch import materialize
from tallylake.sources.tables import Table
from tallylake.streaming import figures, layers, uploads
from tallylake.streaming.runner import ChangeLog, StreamRun
from tests.builders import (
    DAY,
    LATER_LOAD_TIMESTAMP,
    LOAD_TIMESTAMP,
    NEXT_DAY,
    Folder,
    bronze,
    make_df,
    line,
    silver,
    values,
)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"))


@pytest.fixture
def listing(spark, tmp_path):
    return Table(spark, str(tmp_path / "listing"), LISTING_SCHEMA)


def delete_last_commit(run):
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    last_commit = max(
        Path(run.checkpoint, "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def upload(listing, *objects):
    listing.append(
        make_df(
            listing.spark,
            LISTING_SCHEMA,
            *[dict(zip(LISTING_SCHEMA.names, obj)) for obj in objects],
        )
    )


def test_batch_cleans_up_scratch_tables(spark, listing, run):
    upload(listing, ("a.csv", 1, LOAD_TIMESTAMP))
    scratch_files = []
    query = run.start(
        run.read(listing),
        lambda batch_df, _: scratch_files.extend(materialize(batch_df).inputFiles()),
    )
    query.awaitTermination()
    assert scratch_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_files
    )


def test_late_arriving_load_does_not_overwrite_newer_rows(spark, lake, run):
    lake.bronze.append(
        bronze(
            spark, line(load_timestamp=LATER_LOAD_TIMESTAMP), line(date_reported=None)
        )
    )
    layers.upsert_silver(lake.bronze, lake, run).awaitTermination()
    null_partition_files = Folder(lake.silver.path).files("*=__*/*")
    lake.bronze.append(bronze(spark, line(sale_units=9)))
    for _ in range(2):
        layers.upsert_silver(lake.bronze, lake, run).awaitTermination()
        assert values(lake.silver.read(), "date_reported", "sale_units") == [
            (None, 2),
            (DAY, 2),
        ]
        delete_last_commit(run)
    assert Folder(lake.silver.path).files("*=__*/*") == null_partition_files != {}


def test_gold_is_appended_exactly_once_with_batch_timestamp(
    spark, lake, run, dimension_tables
):
    dimensions = read_dimensions(spark, dimension_tables)
    gold = gold_stream_table(spark, f"{lake.root}/gold")
    start_times = []
    for day in (DAY, None):
        lake.silver.append(silver(spark, line(date_reported=day)))
        start_times.append(utc_now())
        layers.append_gold(lake.silver, dimensions, gold, run).awaitTermination()
        delete_last_commit(run)
    first_load_ts, second_load_ts = sorted(
        values(gold.read(), "metadata_technical.load_timestamp")
    )
    assert start_times[0] < first_load_ts < start_times[1] < second_load_ts


def test_brand_correction_removes_row_from_previous_brand_total(spark, lake, run):
    root = f"{lake.root}/totals"
    for row in (
        line(),
        line(brand="Belquo", sale_units=5, load_timestamp=LATER_LOAD_TIMESTAMP),
    ):
        lake.bronze.append(bronze(spark, row))
        figures.start_brand_totals_stream(lake.bronze, root, run).awaitTermination()
        totals = values(figures.brand_totals(spark, root).read(), "brand", "units_sold")
        assert totals == [(row["brand"], row["sale_units"])]
        delete_last_commit(run)


def test_stock_positions_use_latest_plausible_report_date(spark, lake, run):
    path = f"{lake.root}/positions"
    initial_rows = [
        line(date_reported=NEXT_DAY, sale_units=10),
        line(store_code="other"),
    ]
    ignored_rows = [
        line(load_timestamp=LATER_LOAD_TIMESTAMP),
        line(date_reported=DAY.replace(year=2027)),
    ]
    for rows in (initial_rows, ignored_rows):
        lake.bronze.append(bronze(spark, *rows))
        figures.start_stock_positions_stream(lake.bronze, path, run).awaitTermination()
        positions_df = figures.get_stock_positions_log(spark, path).current()
        assert values(positions_df, "units_left", "sold_out") == [(0, True), (8, False)]
        delete_last_commit(run)


def test_change_log_does_not_read_compacted_batches(spark, tmp_path):
    log = ChangeLog(
        spark, str(tmp_path), make_schema(id=LONG, version=LONG), ["id"], fold_every=2
    )
    for batch_id in (0, 1, 1, 2):
        log.write(
            spark.range(3 - batch_id).selectExpr("id", f"{batch_id}L version"), batch_id
        )
    Folder(log.changes.path).put({"batch_id=0/part-broken.parquet": "not Parquet"})
    assert values(log.current()) == [(0, 2), (1, 1), (2, 0)]


def test_change_log_deletes_batches_from_previous_compaction(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), make_schema(id=LONG), ["id"], fold_every=2)
    for batch_id in range(4):
        log.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(
        folder.name[-1] for folder in tmp_path.glob("changes/batch_id=*")
    ) == ["2", "3"]
    assert values(log.current(), "id") == [0, 1, 2, 3]


def test_late_upload_is_counted_in_its_event_time_hour(spark, listing, run, tmp_path):
    path = str(tmp_path / "hourly")
    for objects in (
        [("a.CSV", 0, LOAD_TIMESTAMP), ("b.csv", 1, LATER_LOAD_TIMESTAMP)],
        [("c.csv", 7, LOAD_TIMESTAMP)],
    ):
        upload(listing, *objects, ("folder/", 0, LOAD_TIMESTAMP))
        uploads.monitor_uploads(listing, path, run).awaitTermination()
        delete_last_commit(run)
    hourly_stats = values(uploads.hourly_uploads(spark, path).current())
    assert hourly_stats == [
        (LOAD_TIMESTAMP, "csv", 2, 1, 7, 7),
        (LATER_LOAD_TIMESTAMP, "csv", 1, 0, 1, 1),
    ]


@pytest.mark.parametrize("hours", [12, 30])
def test_conversion_outcomes_match_brute_force_interval_join(
    spark, listing, run, tmp_path, hours
):
    rng = random.Random(1)
    max_delay = dt.timedelta(hours=hours)
    root = str(tmp_path / "watch")

    def make_random_upload(prefix, index, extension):
        delay = dt.timedelta(hours=6 * rng.randrange(14), microseconds=rng.randrange(2))
        return (
            f"{prefix}/{index}/{rng.choice('abcd')}.{extension}",
            1,
            LOAD_TIMESTAMP + delay,
        )

    workbooks = [make_random_upload("landing", i, "XLSX") for i in range(40)]
    outputs = [make_random_upload("archive_transformed", i, "csv") for i in range(40)]
    arrivals = rng.sample(workbooks + outputs, 80)
    for objects in (arrivals[:70], arrivals[65:]):
        upload(listing, *objects)
        uploads.watch_conversions(listing, root, run, max_delay).awaitTermination()

    expected = []
    for path, _, uploaded_at in workbooks:
        csv_name = path[-6:].replace("XLSX", "csv")
        candidate_times = [ts for file, _, ts in outputs if file.endswith(csv_name)]
        matched_times = [
            ts for ts in candidate_times if uploaded_at <= ts <= uploaded_at + max_delay
        ]
        expected.append(
            (
                path,
                uploaded_at,
                len(matched_times),
                min(matched_times, default=None),
                not matched_times,
            )
        )
    outcomes_df = uploads.get_conversion_outcomes_table(spark, root).read().drop("day")
    assert values(outcomes_df) == sorted(expected, key=repr)
