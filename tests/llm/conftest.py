from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR, for tests that find this file first."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(autouse=True)
def importable(spark):
    """Python workers find the library whatever folder the tests are started from."""
    spark.sparkContext.environment["PYTHONPATH"] = ROOT
