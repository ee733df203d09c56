"""Fixture for a dataset with enough labels to evaluate a classifier."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
