"""Tests for the CLI and its configuration."""

import json
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallylake.cli import build_parser, main
from tallylake.deployment import Deployment, read_settings
from tallylake.errors import JobError
from tallylake.schemas import BRAND_KEY, LISTING_SCHEMA
from tallylake.scratch import CHECKPOINT_SETTING, create_scratch_folder, shared_folder
from tallylake.session import unless_set
from tests.builders import (
    DAY,
    LATER_LOAD_TIMESTAMP,
    LOAD_TIMESTAMP,
    NEXT_DAY,
    bronze,
    make_report_cells,
    make_df,
    line,
    make_report_sheet,
    silver,
    values,
    workbook,
)
from tests.failures import stop_inside_overwrite


@pytest.fixture
def tallylake(store, lake, dimension_tables, tmp_path, capsys):
    """Provide a CLI runner that uses a test config and returns the printed counts, if any."""
    tables = dimension_tables | {"gold": f"{lake.root}/gold"}
    settings = [
        f'store = "{store.root}"',
        f'lake = "{lake.root}"',
        "[brands]",
        'Arvenq = "arvenq"',
    ]
    settings += ["[tables]", *[f'{name} = "{path}"' for name, path in tables.items()]]
    config_path = tmp_path / "test.toml"

    def run(command, exit_code=0, extra_config=""):
        config_path.write_text("\n".join([*settings, extra_config]))
        assert main([*command.split(), "--config", str(config_path)]) == exit_code
        return json.loads(capsys.readouterr().out or "null")

    return run


def test_pipeline_jobs_run_in_sequence(tallylake, store, tmp_path):
    sheet = make_report_sheet(make_report_cells(), make_report_cells(ean_code=1))
    store.put({"landing/V/VLDDST01_20260201.xlsx": workbook(Arvenq=sheet)})
    assert tallylake("convert --country v")["written"] == 1
    assert tallylake("bronze --run-id 1")["rows.arvenq"] == 2
    assert tallylake(f"quarantine --target {tmp_path}/checked")["held_rows"] == 1
    assert (
        tallylake(f"merge --run-id 1 --source {tmp_path}/checked/valid")["inserted"]
        == 1
    )
    assert tallylake("silver --run-id 1 --date 2026-02-01")["rows"] == 2
    assert tallylake("gold")["rows"] == 2
    assert tallylake("archive --date 2026-02-02")["landing.moved"] == 1
    assert tallylake("restore")["restored"] == 1
    assert (
        tallylake("nightly --run-id 2 --date 2026-02-03 --incremental")["gold"]["rows"]
        == 2
    )
    assert tallylake("compact")["files_replaced"] == 2


def test_gate_export_extract_and_stream_commands_run(spark, tallylake, lake, tmp_path):
    lake.bronze.append(bronze(spark, line()))
    lake.silver.append(silver(spark, line()))
    spark.sql("SELECT 'VLD' prefix, 'VELDARA' folder").write.parquet(
        f"{tmp_path}/rates"
    )
    upload = {
        "file_path": "landing/V/a.xlsx",
        "size_bytes": 1,
        "uploaded_at": LOAD_TIMESTAMP,
    }
    make_df(spark, LISTING_SCHEMA, upload).write.parquet(f"{tmp_path}/listing")

    assert tallylake(f"gate --target {tmp_path}/gate")["accepted_rows"] == 1
    tallylake(f"export --target {tmp_path}/out --table market_rates={tmp_path}/rates")
    assert (
        tallylake(f"extract --store {tmp_path}/out --target {tmp_path}/text")["lines"]
        == 1
    )
    listing_arg = f"--source {tmp_path}/listing"
    source_args = {
        "gold": f"--source {lake.silver.path}",
        "uploads": listing_arg,
        "conversions": listing_arg,
    }
    for name in (*source_args, "brand-totals", "stock"):
        output_args = (
            f"--checkpoint {tmp_path}/{name}-progress --target {tmp_path}/{name}"
        )
        tallylake(
            f"stream {name} {output_args} --max-files 5 {source_args.get(name, '')}"
        )
        assert any((tmp_path / name).rglob("part-*"))


@pytest.mark.parametrize(
    "writer",
    [
        "nightly --date 2026-02-05 --run-id",
        "merge --run-id",
        "stream silver --checkpoint",
    ],
)
def test_all_writers_apply_configured_silver_rules(
    spark, tallylake, lake, tmp_path, writer
):
    rules = f"[silver]\nkey = {json.dumps(BRAND_KEY)}\nclean = true\nwhole_files = true"
    other_brand_row = line(brand="Belquo", brand_folder="belquo")
    lake.bronze.append(bronze(spark, line(), line(ean_code=1), other_brand_row))
    tallylake("silver --run-id 1", extra_config=rules)
    lake.bronze.append(
        bronze(
            spark,
            line(brand=" Arvenq", sale_units=5, load_timestamp=LATER_LOAD_TIMESTAMP),
        )
    )
    tallylake(f"{writer} {tmp_path}/2", extra_config=rules)
    assert values(lake.silver.read(), "brand", "sale_units") == [
        ("Arvenq", 5),
        ("Belquo", 2),
    ]


def test_nightly_excludes_loads_held_by_quality_gate(spark, tallylake, lake, tmp_path):
    lake.bronze.append(
        bronze(spark, line(), line(ean_code=None, load_timestamp=LATER_LOAD_TIMESTAMP))
    )
    assert tallylake(f"gate --target {tmp_path}/gate")["held_loads"] == 1
    assert tallylake("nightly --run-id 1 --date 2026-02-05")["gold"]["rows"] == 1
    tallylake(f"gate --target {tmp_path}/gate --max-bad-share 1")
    assert tallylake("merge --run-id 2")["inserted"] == 1


def test_all_unreadable_workbooks_are_recorded_and_logged(
    tallylake, store, lake, caplog
):
    store.put({f"landing/V/{i}.xlsx": b"damaged" for i in range(130)})
    assert tallylake("convert")["unreadable"] == 130
    assert values(lake.file_outcomes.read(), "file_path") == sorted(store.files())
    assert all(path in caplog.text for path in store.files())


def test_folder_names_and_extensions_are_configurable(
    spark, tallylake, store, tmp_path
):
    folder_config = """[folders]
        landing = "in/books"
        transformed = "in/text"
        landing_archive = "old/books"
        transformed_archive = "old/text"
        workbook_extensions = [".book"]
        csv_extension = ".txt"
    """
    content = workbook(Arvenq=make_report_sheet(make_report_cells(model="two\nlines")))
    store.put({"in/books/V/a_20260201.BOOK": content, "in/books/V/b.xlsx": content})
    counts = tallylake(
        "nightly --run-id 1 --date 2026-02-03", extra_config=folder_config
    )
    assert counts["convert"] == {"written": 1, "with_line_breaks": 1, "errors": 0}
    archived_path = "old/text/2026-02-03/arvenq/a_20260201.txt"
    assert set(store.files()) == {
        archived_path,
        "old/books/2026-02-03/V/a_20260201.BOOK",
        "in/books/V/b.xlsx",
    }
    tallylake(f"lineage --target {tmp_path}/traced", extra_config=folder_config)
    lineage_rows = values(spark.read.parquet(f"{tmp_path}/traced/slot-1"))
    assert lineage_rows == [
        (
            "1",
            "arvenq",
            "a_20260201.txt",
            "in/books/V/a_20260201.BOOK",
            archived_path,
            2,
            2,
        )
    ]


def test_readers_reject_partially_rewritten_tables(
    spark, tallylake, lake, tmp_path, caplog
):
    for table, build_df in ((lake.bronze, bronze), (lake.silver, silver)):
        with stop_inside_overwrite(table):
            table.rewrite_partitions(build_df(spark, line()))
    jobs = [
        f"{job} --target {tmp_path}/out" for job in ("gate", "quarantine", "export")
    ]
    for command in (*jobs, "report load_audit_counts", "report stockout_spells"):
        caplog.clear()
        tallylake(command, exit_code=1)
        assert "rewrite" in caplog.text


@pytest.mark.parametrize(
    "report",
    ["demand_forecast", "days_of_cover", "file_manifest --run-date 2026-02-01"],
)
def test_report_rejects_missing_date_or_country(report):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["report", *report.split()])


def test_cli_options_override_config_and_failure_sets_exit_code(tallylake, tmp_path):
    tallylake(f"silver --run-id 1 --lake {tmp_path}/other", exit_code=1)
    assert (tmp_path / "other/runs").exists()


def test_missing_config_key_is_logged(spark, caplog):
    assert main(["gold", "--lake", "anywhere"]) == 1
    assert "tables.dim_market" in caplog.text


def test_lists_and_dates_are_parsed():
    args = build_parser().parse_args(["gold", "--dates", "2026-02-01,2026-02-02"])
    assert args.dates == (DAY, NEXT_DAY)


def test_example_config_loads(spark):
    config_path = Path(__file__).parents[1] / "examples/production.toml"
    env = Deployment(spark, read_settings(config_path))
    assert env.sheets.folders == ["arvenq", "belquo", "cindrel"]
    assert (env.layout.landing, env.silver_rules.clean, env.max_bad_share) == (
        "landing",
        False,
        0.01,
    )


def test_temporary_conf_respects_explicit_values_and_resets_on_exit(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with unless_set(spark, configured_key, "UTC"), unless_set(spark, unset_key, 5):
        assert (
            spark.conf.get(configured_key) != "UTC" and spark.conf.get(unset_key) == "5"
        )
    assert spark.conf.get(unset_key) == "0"


def test_scratch_uses_configured_folder_and_requires_one_on_cluster(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in create_scratch_folder(spark)
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
