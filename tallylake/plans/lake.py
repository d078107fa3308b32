"""The tables under a lake root and the audit log of the runs that modified them."""

import datetime as dt
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.types import MapType

from tallylake.errors import FileTransferError
from tallylake.functions.dates import utc_now
from tallylake.operators.conform import conform_to_schema
from tallylake.operators.joins import lookup_join
from tallylake.operators.layout import as_they_are
from tallylake.plans.file_report import FileReport
from tallylake.schemas import (
    BOOLEAN,
    BRONZE_SCHEMA,
    DATE,
    LOAD_KEY,
    LONG,
    SILVER_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from tallylake.sources.filesystem import HadoopPath
from tallylake.sources.tables import Counts, Table

log = logging.getLogger(__name__)

HEADER_CHECKS_SCHEMA = make_schema(
    file_path=STRING,
    header=STRING,
    accepted=BOOLEAN,
    run_id=STRING,
    load_timestamp=TIMESTAMP_NTZ,
)
LOADS_SCHEMA = make_schema(
    run_id=STRING, brand_folder=STRING, load_timestamp=TIMESTAMP_NTZ
)
GATE_RESULTS_SCHEMA = make_schema(
    brand_folder=STRING,
    load_timestamp=TIMESTAMP_NTZ,
    row_count=LONG,
    null_distributor=LONG,
    null_ean=LONG,
    null_date=LONG,
    bad_rows=LONG,
    repeated_keys=LONG,
    passed=BOOLEAN,
    run_id=STRING,
    judged_at=TIMESTAMP_NTZ,
)
FILE_OUTCOMES_SCHEMA = make_schema(
    run_id=STRING,
    stage=STRING,
    file_path=STRING,
    sheet=STRING,
    dest_path=STRING,
    status=STRING,
    detail=STRING,
    run_date=DATE,
)
RUN_LOG_SCHEMA = make_schema(
    run_id=STRING,
    stage=STRING,
    outcome=STRING,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    counts=MapType(STRING, LONG),
    error=STRING,
)


def silver_table(spark: SparkSession, path: str) -> Table:
    """Return the silver table at ``path``."""
    return Table(spark, path, SILVER_SCHEMA, ("date_reported",))


@dataclass(frozen=True)
class Lake:
    """The root directory of the bronze, silver and load audit tables."""

    spark: SparkSession
    root: str

    @property
    def bronze(self) -> Table:
        """All ingested rows, partitioned by brand folder and report date."""
        return Table(
            self.spark,
            f"{self.root}/bronze",
            BRONZE_SCHEMA,
            ("brand_folder", "date_reported"),
        )

    @property
    def silver(self) -> Table:
        """The latest row for each business key, partitioned by report date."""
        return silver_table(self.spark, f"{self.root}/silver")

    def header_checks(self, load_id: str | None = None) -> Table:
        """Return the table of per-file header validation results, for one load or all loads."""
        folder = f"{self.root}/header_checks" + (
            f"/load_id={load_id}" if load_id else ""
        )
        return Table(self.spark, folder, HEADER_CHECKS_SCHEMA)

    @property
    def file_outcomes(self) -> Table:
        """Per-file outcomes of file jobs, such as conversion and archiving."""
        return Table(
            self.spark,
            f"{self.root}/file_outcomes",
            FILE_OUTCOMES_SCHEMA,
            ("run_date",),
        )

    @property
    def verdicts(self) -> Table:
        """Quality gate metrics and pass/fail results, with one row per evaluation of a load."""
        return Table(self.spark, f"{self.root}/verdicts", GATE_RESULTS_SCHEMA)

    def without_held_loads(self, bronze: DataFrame) -> DataFrame:
        """Exclude rows from loads that have failed the quality gate and never passed it."""
        if not self.verdicts.folder.exists():
            return bronze
        gate_results = (
            self.verdicts.read()
            .groupBy(*LOAD_KEY)
            .agg(bool_or("passed").alias("passed"))
        )
        return lookup_join(
            bronze, gate_results.filter(~col("passed")), LOAD_KEY, "anti"
        )

    def withdrawn(self, load_date: dt.date) -> "Lake":
        """Return the lake of bronze and silver rows removed by rolling back a date's loads."""
        return Lake(self.spark, f"{self.root}/withdrawn/{load_date}")

    def loads(self) -> DataFrame:
        """Read the load-to-run mapping, which joins to bronze on brand folder and load time."""
        folder = HadoopPath(self.spark, self.root) / "loads"
        return self.spark.read.schema(LOADS_SCHEMA).json(
            [str(folder)] if folder.exists() else []
        )

    def note_loads(self, run_id: str, load_times: Mapping[str, dt.datetime]) -> None:
        """Record each brand folder's load time. Call this before appending any rows."""
        entries = [
            dict(zip(LOADS_SCHEMA.names, (run_id, folder, load_time.isoformat())))
            for folder, load_time in load_times.items()
        ]
        self._note("loads", *entries)

    def run_log(self) -> DataFrame:
        """Read the run log: one row per stage attempt, with its counts and outcome."""
        return self.spark.read.schema(RUN_LOG_SCHEMA).json(f"{self.root}/runs")

    @contextmanager
    def stage(self, run_id: str, stage_name: str) -> Iterator[Counts]:
        """Yield a counts dict and write it to the run log with the stage's outcome, even on failure."""
        counts: Counts = {}
        entry = {
            "run_id": run_id,
            "stage": stage_name,
            "started_at": utc_now().isoformat(),
        }
        try:
            yield counts
            entry["outcome"] = "finished"
        except BaseException as error:
            entry.update(outcome="failed", error=f"{type(error).__name__}: {error}")
            raise
        finally:
            entry.update(ended_at=utc_now().isoformat(), counts=counts)
            log.info(
                "run %s: %s %s with %s", run_id, stage_name, entry["outcome"], counts
            )
            self._note("runs", entry)

    def file_stage(
        self,
        run_id: str,
        run_date: dt.date,
        stage_name: str,
        job: Callable[[], FileReport],
    ) -> FileReport:
        """Run a file job as a stage and persist the per-file outcomes, even if some files fail."""
        audit_columns = {
            "run_id": lit(run_id),
            "run_date": lit(run_date),
            "stage": lit(stage_name),
        }

        def record_outcomes(report: FileReport | FileTransferError) -> None:
            counts.update(report.counts)
            outcomes = conform_to_schema(
                report.outcomes.withColumns(audit_columns), FILE_OUTCOMES_SCHEMA
            )
            self.file_outcomes.append(outcomes, as_they_are)

        with self.stage(run_id, stage_name) as counts:
            try:
                record_outcomes(report := job())
            except FileTransferError as error:
                record_outcomes(error)
                raise
        return report

    def _note(self, folder: str, *entries: dict) -> None:
        file = HadoopPath(self.spark, self.root) / folder / f"{uuid.uuid4().hex}.json"
        file.create("".join(json.dumps(entry) + "\n" for entry in entries))
