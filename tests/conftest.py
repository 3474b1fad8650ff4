import os

import pytest

from stormledger.jobs import discover_jobs
from stormledger.session import build_session
from tests.builders import write_inputs
from tests.comparing import to_sorted_tuples
from tests.oddities import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, so results that depend on the time zone fail their tests."""
    session = build_session(
        os.cpu_count(),
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark configuration for a single test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate cluster-scale execution on small data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def run_job(spark, tmp_path_factory):
    """Run a job by name on the given input tables and return its sorted rows, optionally selecting columns."""

    def run(name, *columns, settings=None, **tables):
        data_dir = write_inputs(tmp_path_factory.mktemp(name), **tables)
        return to_sorted_tuples(
            discover_jobs()[name](
                spark, data_dir, **({"settings": settings} if settings else {})
            ),
            *columns,
        )

    return run


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def gappy_dir():
    """Return the directory of sample data with injected nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(get_data_dir("odd")):
        pytest.skip("the test data has no odd folder")
    return get_data_dir("odd")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), intensity_ratings=[])
