"""Shared fixtures for the Spark session and test data."""

from itertools import count

import pytest

from tests.building import write_export
from tests.odd_rows import generate_edge_case_tables
from tierwise.session import build_session

pytest.register_assert_rewrite("tests.comparing", "tests.losing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, which must not affect any result."""
    session = build_session(
        "tierwise-tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.maxPlanStringLength": "2000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def export(tmp_path):
    """Provide a factory that writes a new export and returns its path. Omitted tables are empty."""
    counter = count()
    return lambda **tables: write_export(tmp_path / f"export-{next(counter)}", tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})
