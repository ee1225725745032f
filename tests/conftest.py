"""Shared fixtures for the Spark session and test data directories."""

import threading

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from rostermill.session import build_session
from rostermill.sources.store import Table
from tests import awkward
from tests.support import physical_plan, sample_folder, write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and auto-broadcast joins so small data shuffles like large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_data():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_data():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_data(request):
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture(params=["sample", "awkward"])
def populated_data(request):
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def run_with_stops(monkeypatch):
    """Run a job, injecting a failure after each write and restarting it until it completes."""
    original_write = Table._write
    write_lock = threading.Lock()

    def write_then_fail(table, kind, rows, step, **options):
        if any(part.step == step for part in table._parts()):
            return original_write(table, kind, rows, step, **options)
        # Building the DataFrame may trigger other writes, which must happen first.
        df = rows if isinstance(rows, DataFrame) else rows()
        if write_lock.acquire(blocking=False):
            original_write(table, kind, df, step, **options)
        raise InterruptedError("stopped by the test")

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_then_fail)
            for restart_count in range(100):
                try:
                    result = job()
                except (InterruptedError, StreamingQueryException) as error:
                    assert "stopped by the test" in str(error)
                    write_lock.release()
                else:
                    assert restart_count > 2
                    return result
        pytest.fail("the job makes no progress")

    return run


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame written or collected during the test."""
    captured_plans = []

    def patch_action(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def capture_plan_and_call(self, *args):
            captured_plans.append(physical_plan(get_df(self)))
            return original_method(self, *args)

        monkeypatch.setattr(cls, method_name, capture_plan_and_call)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    patch_action(ClassicDataFrame, "collect", lambda df: df)
    return captured_plans
