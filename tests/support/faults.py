"""Fault injection for warehouse writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from shiftgauge.sources.warehouse import Warehouse

OUTAGE_MESSAGE = "storage is unreachable"


@contextmanager
def outage_at(table_name: str) -> Iterator[None]:
    """Fail every write to the table and assert that the block raises the injected error."""
    original_own_path = Warehouse._own_path

    def failing_own_path(warehouse, table):
        if table.name == table_name:
            raise OSError(OUTAGE_MESSAGE)
        return original_own_path(warehouse, table)

    with patch.object(Warehouse, "_own_path", failing_own_path), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert OUTAGE_MESSAGE in f"{exc_info.value} {exc_info.value!r}"
