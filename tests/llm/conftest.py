import os

import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """Return a new session on the shared SparkContext with fewer shuffle partitions, since these tables are tiny."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
