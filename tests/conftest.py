import os
from pathlib import Path

import pytest

from shiftgauge.sources.warehouse import Warehouse
from tests.support.awkward_tables import make_edge_case_tables
from tests.support.builders import make_small_dimensions, write_tables
from tests.support.session import build_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("catalog"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic warehouse with about 50,000 fact rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small warehouse of edge cases and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create a writable warehouse containing only a few agents, teams and dates."""
    return Warehouse(
        spark, write_tables(tmp_path / "warehouse", make_small_dimensions())
    )


@pytest.fixture
def large_dimensions(monkeypatch) -> None:
    """Treat every dimension as too large to broadcast."""
    monkeypatch.setattr("shiftgauge.sources.warehouse.MAX_LOOKUP_BYTES", 0)
