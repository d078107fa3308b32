"""Exceptions for expected job failures."""

from pyspark.sql import DataFrame


class JobError(RuntimeError):
    """Base class for job failures. The message describes the cause."""


class NoInputError(JobError):
    """A job that requires input found no rows and wrote no output."""


class CountMismatchError(JobError):
    """Row count reconciliation failed."""


class FileTransferError(JobError):
    """Some files could not be fetched, written or moved. All other files were processed."""

    def __init__(self, message: str, outcomes: DataFrame, counts: dict[str, int]):
        super().__init__(message)
        self.outcomes = outcomes
        self.counts = counts


class NotConvergedError(JobError):
    """An iterative job reached its iteration limit before converging within tolerance."""
