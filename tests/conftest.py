"""Shared Spark session and input directory fixtures."""

import os
from pathlib import Path

import pytest

from newsweir.scratch import tidy
from newsweir.session import get_session
from newsweir.sources.store import ArticleStore
from tests.awkward import generate_edge_case_tables
from tests.building import LARGE_SCALE_SETTINGS, settings, write_snapshot


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # This zone has DST gaps at midnight, which expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            # Fail any test whose plan contains an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def tidy_working_folders():
    with tidy():
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return ArticleStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield
