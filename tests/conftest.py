import os
from pathlib import Path

import pytest

from cohortscope.operators import joins
from cohortscope.session import session_builder
from tests.odd_registry import write_edge_case_registry
from tests.support import Registry


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("cohortscope tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.session.timeZone", "America/Mexico_City")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_registry(tmp_path_factory, data_dir):
    registry_dir = tmp_path_factory.mktemp("odd-registry")
    write_edge_case_registry(registry_dir, parameters_from=data_dir / "sf0.001")
    return Registry(registry_dir)


@pytest.fixture(scope="session", params=["typical", "odd"])
def registry(request, data_dir):
    """Run a test against a typical dataset and a small edge-case dataset of mostly dirty data."""
    if request.param == "typical":
        return Registry(data_dir / "sf0.01")
    return request.getfixturevalue("odd_registry")


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(request, monkeypatch):
    """Run a test with broadcast joins and with the salted fallback for large lookup tables."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(values):
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
