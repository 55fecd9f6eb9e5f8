"""Shared fixtures for the Spark session and test data directories."""

import os
import re

import pytest

from offerlens.session import build_session
from tests.awkward import make_edge_case_tables
from tests.builders import write_data_dir


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a small local session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("offerlens tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples):
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shuffles_of(capsys):
    """Return a function that lists the shuffles in a DataFrame's plan as (column names, partitioning) pairs."""

    def find_shuffles(df):
        df.explain("formatted")
        exchanges = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)",
            capsys.readouterr().out,
        )
        return [
            (set(re.findall(r"(\w+)#", columns)), partitioning)
            for columns, partitioning in exchanges
        ]

    return find_shuffles
