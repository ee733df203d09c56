"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tabflow.session import get_local_session
from tests.rough_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session("tabflow-tests", memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_folder():
    """Return a dataset large enough for meaningful holdout metrics."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_folder(small_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(Path(small_folder), folder)
    return str(folder)


@pytest.fixture(params=["small_folder", "rough_folder"])
def any_folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def override(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override
    for key, value in original_values.items():
        spark.conf.set(key, value)
