import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.books import generate_edge_case_tables, write_book
from tests.support import LARGE_SCALE_PLAN_CONF, override_spark_conf

# On small tables the JVM's optimising JIT compiler costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={base_dir} {_FAST_STARTUP_JVM_OPTIONS}",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The next two settings let sessions in different tests share the codegen cache.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # DST starts in this zone a week before the run day, which exposes time zone dependence.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_book(tmp_path_factory):
    return write_book(
        tmp_path_factory.mktemp("messy"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return write_book(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_scale_plans(spark):
    with override_spark_conf(spark, LARGE_SCALE_PLAN_CONF):
        yield
