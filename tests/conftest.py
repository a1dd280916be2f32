import os
from pathlib import Path

import pytest

from netsluice.session import build_session
from netsluice.store.tables import Store
from tests import awkward
from tests.support import force_large_input_paths, write_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Fail the test on any implicit cross join, even in an intermediate step.
        "spark.sql.crossJoin.enabled": "false",
        # Use a zone with DST and a half-hour offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(monkeypatch):
    force_large_input_paths(monkeypatch)


@pytest.fixture(params=["given", "awkward"])
def data_dir(request) -> str:
    """Return the realistic or edge-case dataset directory. The latter also forces the large-input code paths."""
    if request.param == "given":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
