"""Shared fixtures for the Spark session, data directories and storage layout."""

import os
import time
from pathlib import Path

import pytest
from hypothesis import Phase, settings

from postlens.session import build_session
from postlens.sources.layout import StorageLayout
from tests.awkward_archive import write_archive

# Spark converts collected timestamps to the process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()

# Each example is a batch of values that triggers a Spark job, so shrinking is too expensive.
settings.register_profile(
    "spark", max_examples=8, deadline=None, database=None, phases=[Phase.generate]
)
settings.load_profile("spark")

# Skip the optimizing JIT compiler: its overhead outweighs the gain on thousands of tiny jobs.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def layout(tmp_path):
    return StorageLayout(str(tmp_path / "root"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for one test, then restore the original values."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONF)
