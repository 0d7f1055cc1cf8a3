import os

import pytest

from spokeline.session import build_session
from tests.support import awkward_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a daylight saving time zone, to expose results that depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Generated tables with 20,000 trips."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Handwritten tables in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.TABLES)


@pytest.fixture(params=["sample", "awkward"])
def tables_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
