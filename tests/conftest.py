import os

import pytest

from heatrun.session import build_session

pytest.register_assert_rewrite("tests.brute_force")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the named queries on these tables: awkward, awkward-cramped, empty, or a folder in TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This time zone has a DST transition on the date of the synthetic logs; results must not be affected.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]
