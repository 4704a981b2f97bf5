import os

import pytest

from gridloom.cli import main
from gridloom.session import CHECKPOINT_SETTING, build_session
from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The performance tests look up completed stages.
        "spark.ui.retainedStages": "100000",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone far from UTC, with daylight saving time, exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("gridloom-tests", "local[3, 2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_tables():
    """Return the path of a standard test dataset. Set ``TEST_DATA_SET`` to override the default."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_edge_case_tables(str(tmp_path_factory.mktemp("odd")))


@pytest.fixture(params=["given_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command in the test Spark session and return its stdout."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command
