import os

import pytest

from staygauge.session import build_session
from tests import odd_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that named queries run on",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(local_cores=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    """Create a data folder with a few hand-written edge-case rows."""
    return odd_tables.write(data_dir, tmp_path_factory.mktemp("odd"), odd_tables.ROWS)


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory):
    """Create a data folder in which the tables that scale with data volume are empty."""
    return odd_tables.write(
        data_dir, tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.ROWS, [])
    )
