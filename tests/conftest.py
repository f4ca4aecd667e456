import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from lanecast.catalog import jobs
from lanecast.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST, so that every test also checks time zone independence."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def with_settings(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(with_settings):
    """Disable AQE partition coalescing, so that groups in small inputs span several partitions as they do at scale."""
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def pool():
    """Provide a thread pool to run independent jobs concurrently, since query planning dominates on small tables."""
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def long_fits(request, spark, tmp_path_factory):
    """Run the selected modules' ``LONG_FITS`` jobs, and return a lookup for each job's output directory and result.

    Each entry names a job and its data directory fixture. Boosting mostly waits on a sequence of small Spark jobs,
    so all entries run concurrently.
    """

    def run_job(job, data_dir, output_dir):
        accepts_output_dir = "output_dir" in inspect.signature(job).parameters
        return output_dir, (
            job(spark, data_dir, str(output_dir))
            if accepts_output_dir
            else job(spark, data_dir)
        )

    requested_fits = dict.fromkeys(
        fit
        for item in request.session.items
        for fit in getattr(item.module, "LONG_FITS", ())
    )
    with ThreadPoolExecutor(len(requested_fits)) as executor:
        futures = {
            (job_name, data_fixture): executor.submit(
                run_job,
                jobs()[job_name],
                request.getfixturevalue(data_fixture),
                tmp_path_factory.mktemp(job_name),
            )
            for job_name, data_fixture in requested_fits
        }
    return lambda job_name, data_fixture: futures[job_name, data_fixture].result()


@pytest.fixture(scope="session")
def altered_dir(tmp_path_factory):
    """Write the edge-case readings with modified traffic volumes in the test period."""
    readings = [
        (
            row | {"traffic_volume": 17}
            if row["date_time"] and row["date_time"].year >= 2018
            else row
        )
        for row in generate_edge_case_tables()["readings"]
    ]
    return write_tables(tmp_path_factory.mktemp("altered"), readings=readings)
