import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from funnelmart.operators.skew import HOT_KEY_THRESHOLD_CONF
from funnelmart.session import CHECKPOINT_SETTING, create_local_session

pytest.register_assert_rewrite("tests.comparing")

# Force the large-input code paths: disable automatic broadcast joins and treat keys with only a few rows as hot.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_THRESHOLD_CONF: "5",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole-table tests read",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="take the large-data code paths in every test",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory) -> SparkSession:
    session = create_local_session(8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        set_shared_dir(str(tmp_path_factory.mktemp("shared")))
    if request.config.getoption("--as-if-large", False):
        for name, value in LARGE_INPUT_CONF.items():
            session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with configured(spark, LARGE_INPUT_CONF):
        yield


def set_shared_dir(path: str) -> None:
    """Set the shared checkpoint directory. On a running session, only the builder can change this setting."""
    SparkSession.builder.config(CHECKPOINT_SETTING, path).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
