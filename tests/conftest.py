import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from strongroom.catalog import discover_jobs
from strongroom.session import build_session
from strongroom.sources.topic import FolderTopic
from strongroom.sources.warehouse import Warehouse
from tests import hostile_data, worked_example
from tests.support import NO_BROADCAST, settings, write_datasets

# Many short jobs on a local disk: these spare compile time and file system calls.
FAST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "strongroom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Far from UTC and with daylight saving, so that any reliance on the zone shows.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            **FAST_SPARK_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """A session in which no table counts as small, so that jobs take their large-scale plans."""
    session = spark.newSession()
    for name, value in NO_BROADCAST.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def no_broadcast(spark):
    """Makes the main session behave like `spark_at_scale` for one test."""
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "tiny": str(root / "sf0.001"),
        "small": str(root / "sf0.01"),
        "medium": str(root / "sf0.1"),
        "hostile": hostile_data.write(tmp_path_factory.mktemp("hostile")),
        "worked": worked_example.write(tmp_path_factory.mktemp("worked")),
        "empty": write_datasets(tmp_path_factory.mktemp("empty")),
    }


def _get_requested_job_run(test):
    """The job and the data that a test asks for, by its parameters or its `job` mark."""
    parameters = test.callspec.params if hasattr(test, "callspec") else {}
    mark = test.get_closest_marker("job")
    chosen = {"job": mark.args[0], **mark.kwargs, **parameters} if mark else parameters
    return chosen["job"], chosen["data"]


@pytest.fixture(scope="module")
def runs(request, spark, spark_at_scale, data_dirs):
    """Starts the jobs of all of a module's selected tests, since one alone leaves cores idle."""

    def run(job, data):
        session = spark_at_scale if data == "hostile" else spark
        return discover_jobs()[job](session, data_dirs[data]).toArrow()

    wanted = dict.fromkeys(
        _get_requested_job_run(test)
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {key: pool.submit(run, *key) for key in wanted}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, runs):
    """What the test's job returned on the test's data, as an Arrow table."""
    return runs[_get_requested_job_run(request.node)].result()


@pytest.fixture
def data_dir(request, data_dirs):
    """The folder on which `result` was computed."""
    return data_dirs[_get_requested_job_run(request.node)[1]]


@pytest.fixture
def run_on(spark, tmp_path):
    """Runs a job on some raw rows and any other tables."""

    def run(job, *raw, **tables):
        return job(
            spark,
            write_datasets(tmp_path / job.__name__, raw_transactions=raw, **tables),
        )

    return run


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))
