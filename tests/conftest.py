import os
from pathlib import Path

import pytest

from recordferry.session import build_session, overridden
from recordferry.sources.keyed import KeyedStore

pytest.register_assert_rewrite("tests.support")

# Disable auto-broadcast and partition coalescing so that small test data exercises the large-input code paths.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the input folder under TEST_DATA_DIR that queries run on",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        "local[4]",
        {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "2g"},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, pytestconfig):
    return str(data_root / pytestconfig.getoption("scale"))


@pytest.fixture
def large_inputs(spark):
    with overridden(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("large_inputs")


@pytest.fixture
def store(spark, tmp_path):
    return KeyedStore(spark, tmp_path / "store")
