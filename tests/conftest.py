import os
from itertools import count

import pytest

from metricloom.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import write_source


def data_folder(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone, to catch time-zone-dependent results."""
    session = build_session(
        "metricloom tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_source():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_source():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def source_of(tmp_path):
    """Return a factory that writes a source from rows keyed by table. Other tables are empty."""
    source_ids = count()
    return lambda **tables: write_source(
        tmp_path / f"source-{next(source_ids)}", tables
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
