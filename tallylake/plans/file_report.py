"""Per-file job outcomes and their summary counts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.errors import FileTransferError
from tallylake.session import log_row_warnings
from tallylake.sources.tables import Counts

log = logging.getLogger(__name__)

FAILED = "failed"


@dataclass(frozen=True)
class FileReport:
    """The result of a file job. ``outcomes`` has file_path, status and a ``detail`` for any problem."""

    outcomes: DataFrame
    counts: Counts


def outcome_counts(outcomes: DataFrame, *group_cols: str) -> Counts:
    """Rows per combination of columns that take few values, under names like ``landing.moved``."""
    return {
        ".".join(row[:-1]): row[-1]
        for row in outcomes.groupBy(*group_cols).count().collect()
    }


def finalize_report(job_name: str, outcomes: DataFrame, counts: Counts) -> FileReport:
    """Log problems and totals once all files have been attempted, then raise if any failed."""
    log_row_warnings(log, job_name, outcomes.filter(col("detail").isNotNull()))
    error_count = sum(count for name, count in counts.items() if name.endswith(FAILED))
    counts = {**counts, "errors": error_count}
    log.info("%s: %s", job_name, counts)
    if error_count:
        raise FileTransferError(
            f"{job_name}: {error_count} file(s) failed; see the log", outcomes, counts
        )
    return FileReport(outcomes, counts)
