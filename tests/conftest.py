import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landonce.schemas import ORDER_SCHEMA
from landonce.settings import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY
from tests import awkward_data
from tests.support import order

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Force small inputs through the large-data code paths: blocks, salting and no broadcast joins.
_LARGE_DATA_CONF = {
    BLOCK_ROWS_KEY: "7",
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        # The inputs are tiny, so the JVM's optimizing compiler would cost more than it saves.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.driver.memory", "3g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def orders(spark):
    """Return a factory that builds an orders DataFrame with one row per given ID."""
    return lambda *ids: spark.createDataFrame(
        [order(order_id) for order_id in ids], ORDER_SCHEMA
    ).coalesce(1)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(settings):
    for key, value in _LARGE_DATA_CONF.items():
        settings(key, value)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir, awkward_dir):
    """Yield a function that returns a `job` parameter's result on `data_dir` as an Arrow table.

    A module's selected jobs run concurrently, since on so little data each would leave most
    cores idle. The edge-case dataset runs with the large-data config.
    """
    session = spark.newSession()
    for key, value in _LARGE_DATA_CONF.items() if data_dir == awkward_dir else ():
        session.conf.set(key, value)
    tests = [item for item in request.session.items if item.module is request.module]
    jobs = dict.fromkeys(
        t.callspec.params["job"] for t in tests if "job" in t.fixturenames
    )

    def run_job(job):
        return job(session, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        futures = {job: pool.submit(run_job, job) for job in jobs}
        yield lambda job: futures[job].result()
