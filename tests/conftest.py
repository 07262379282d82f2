import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake.jobs import JOBS
from cartlake.session import build_session
from tests.awkward import write_edge_case_exports
from tests.tables import write_exports


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="data to check the jobs on: awkward and empty (default), awkward-SEED, or a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("data", None) or ["awkward", "empty"]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create the shared SparkSession. It deliberately uses a DST time zone, as no result may depend on the zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    jvm_startup_opts = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    conf = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{jvm_startup_opts} -Dderby.system.home={tmp_dir}",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to sample exports that are large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory, empty_dir):
    """Return the path to the selected dataset, by default the smallest exports plus the edge-case rows."""
    if request.param == "empty":
        return empty_dir
    if not request.param.startswith("awkward"):
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return write_edge_case_exports(
        tmp_path_factory.mktemp("awkward"), int(request.param.partition("-")[2] or 0)
    )


@pytest.fixture(scope="session")
def started_jobs(request, spark, data_dir):
    """Run the jobs of all selected tests concurrently, since query planning dominates the runtime of small jobs."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if "result" in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda name: JOBS[name](spark, data_dir).toArrow(), job)
            for job in sorted(selected_jobs)
        }


@pytest.fixture
def result(started_jobs, job):
    """Return the output of the test's ``job`` on ``data_dir``."""
    return started_jobs[job].result()
