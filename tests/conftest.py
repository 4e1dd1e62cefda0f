"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from rolesieve.session import session_builder
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return input directories for three supplied scale factors, edge cases and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "tiny": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.1"),
        "small": str(data_root / "sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
