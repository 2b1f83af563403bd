from __future__ import annotations

import os

import hypothesis
import pytest

from formgrid.session import get_session, overriding
from formgrid.sources.tables import read_tables
from formgrid.storage.scratch import new_scratch_path
from tests import datasets

# Each example runs Spark jobs, so limit the number of examples and disable shrinking.
hypothesis.settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on this time zone, so use one far from UTC and the schedule's.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate production-scale tables."""
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def own_scratch(spark):
    """Use a new scratch subdirectory to isolate staged tables from other sessions."""
    with overriding(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overriding(
            spark, {"spark.checkpoint.dir": new_scratch_path(spark, "test")}
        ):
            yield


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("example"), datasets.make_example_dataset()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("awkward"), datasets.awkward(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("empty"), {"report_sources": [("A", 1)]}
    )


@pytest.fixture(scope="session")
def example(spark, example_dir):
    return read_tables(spark, example_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return read_tables(spark, awkward_dir)
