"""Inject failures at specific points in a job to simulate a cluster crash."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tierwise.sources.warehouse import Warehouse

MESSAGE = "stopped on purpose"


@contextmanager
def stop_while_writing(table: str):
    """Fail the job on its first write to ``table``; the other writes in that commit succeed."""
    original_write = Warehouse._write

    def failing_write(warehouse, change):
        if change.table == table:
            raise RuntimeError(MESSAGE)
        return original_write(warehouse, change)

    with patch.object(Warehouse, "_write", failing_write), pytest.raises(
        Exception, match=MESSAGE
    ):
        yield


@contextmanager
def stop_after_commit():
    """Fail the job right after its first commit, before Spark marks the micro-batch complete."""
    original_commit = Warehouse.commit

    def commit_then_fail(warehouse, *args, **kwargs):
        original_commit(warehouse, *args, **kwargs)
        raise RuntimeError(MESSAGE)

    with patch.object(Warehouse, "commit", commit_then_fail), pytest.raises(
        Exception, match=MESSAGE
    ):
        yield
