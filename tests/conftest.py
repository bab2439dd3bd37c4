"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from rillwork.plans.joins import MAX_BROADCAST_BYTES_SETTING
from rillwork.plans.skew import MIN_HOT_ROWS_SETTING, MIN_INPUT_BYTES_SETTING
from rillwork.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # On tiny tables the JVM's optimizing compiler costs more time than it saves.
    jvm_options = ["-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=512m"]
    jvm_options.append(f"-Dderby.stream.error.file={tmp_dir}/derby.log")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(jvm_options),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def wary_spark(spark):
    """A session that forces large-input plans (skew handling, no broadcast) in a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(MIN_INPUT_BYTES_SETTING, "0")
    session.conf.set(MIN_HOT_ROWS_SETTING, "1")
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
