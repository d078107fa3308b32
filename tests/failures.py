"""Fault injection helpers for crash recovery tests."""

from contextlib import contextmanager
from unittest import mock

import pytest

from tallylake.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_inside_overwrite(table):
    """Expect the block to overwrite the table, and crash it just after the old files are removed."""
    original_take_from = Table._take_from

    def failing_take_from(target, staged, names):
        if target.path == table.path:
            raise SimulatedCrash
        original_take_from(target, staged, names)

    with mock.patch.object(Table, "_take_from", failing_take_from), pytest.raises(
        SimulatedCrash
    ):
        yield
