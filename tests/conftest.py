import os

import pytest

from saldo.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="saldo-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    # The copy with nulls, repeated rows and repeated keys sits beside the scale folders.
    return os.path.join(data_root, "odd")
