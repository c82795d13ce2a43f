import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from stridebook.catalog import get_jobs
from stridebook.session import get_session, setting
from tests.support import awkward, tables

DATA_KINDS = ["season", "awkward_data", "no_data"]
COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a non-UTC time zone with DST, to catch time-zone-dependent results."""
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session(8, **settings)


@pytest.fixture(scope="session")
def season():
    """A realistic season of data for about fifty athletes."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_season():
    """A season with enough athletes to measure a model's accuracy."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Small tables of edge cases: ties, boundary values, nulls and corrupt files."""
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.make_tables(seed=1)
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    """Empty versions of all input tables."""
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small groups span partitions as large ones would."""
    with setting(spark, COALESCE_PARTITIONS_CONF, "false"):
        yield


@pytest.fixture(params=DATA_KINDS)
def data_dir(request):
    """The input directory, parametrized over each test dataset."""
    if request.param == "awkward_data":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", params=DATA_KINDS)
def job_results(request, spark):
    """A data directory and a completed future for each job ``name`` the module's tests request.

    Small jobs spend most of their time waiting, so running them concurrently saves minutes.
    """
    input_dir = request.getfixturevalue(request.param)
    jobs = get_jobs()
    job_names = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module and "job_results" in test.fixturenames
    )

    def run_job(name):
        return jobs[name](spark, input_dir).toArrow()

    coalesce_enabled = "false" if request.param == "awkward_data" else "true"
    with setting(spark, COALESCE_PARTITIONS_CONF, coalesce_enabled), ThreadPoolExecutor(
        5
    ) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in job_names
        }
    return input_dir, futures
