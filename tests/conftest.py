import os

import pytest
from comparing import data_root, duck_views

from curatorium.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("curatorium-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def base() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_base() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(base):
    return duck_views(base)
