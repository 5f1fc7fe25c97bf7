import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from labelwright import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Write the smallest dataset with additional edge-case scopes and return its directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        awkward.TABLES,
        on_top_of=data_root / "sf0.001",
    )


@pytest.fixture(scope="session")
def background(spark):
    """Provide a thread pool for running small jobs concurrently, since a single job leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield pool
    pool.shutdown(cancel_futures=True)
