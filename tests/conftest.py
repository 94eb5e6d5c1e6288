"""Fixtures for the shared Spark session, the test datasets and a fresh lake per test."""

import sys

import odd_tables
import pytest
from pyspark.sql import SparkSession
from samples import BARRIOS, USERS, make_dataframe
from support import data_dir, settings

from geostrata import schemas
from geostrata.operators.joins import BROADCAST_LIMIT_KEY
from geostrata.plans.silver import Enrichment
from geostrata.sources.lake import Lake

# Tests run thousands of tiny jobs, so compilation and process startup dominate the runtime.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]
if sys.platform == "linux":
    JVM_OPTIONS.append("-Djdk.lang.Process.launchMechanism=vfork")
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_STARTUP_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir):
    """Run a test on both the sample dataset and the small edge-case dataset."""
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


@pytest.fixture(scope="session")
def enrich(spark):
    return Enrichment.of(
        make_dataframe(spark, USERS, schemas.USER),
        make_dataframe(spark, BARRIOS, schemas.FEATURE),
    )


@pytest.fixture
def silver_of(spark, enrich):
    """Return a function that enriches a list of event rows into silver rows without validation."""
    return lambda rows: enrich(make_dataframe(spark, rows, schemas.EVENT))


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins, as if every lookup table exceeded the size threshold."""
    with settings(
        spark, {BROADCAST_LIMIT_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test twice, with and without broadcast joins."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
