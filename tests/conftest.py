import os

import pytest
from pyspark.sql import SparkSession

from barcast.sources.store import Store
from tests import awkward_tables
from tests.support import InputTables

JVM_OPTIONS = "-Xms2g -XX:+AlwaysPreTouch -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("barcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        # Thousands of tiny jobs run faster with a fixed heap size and the optimising JIT compiler disabled.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone, so test with one that observes daylight saving time.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def market(data_dir):
    """Realistic market data tables."""
    return InputTables(os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small edge-case tables with frequent ties, nulls, duplicates and unusual names."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(output_dir)
    return InputTables(str(output_dir))


@pytest.fixture(scope="session", params=["market", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)
