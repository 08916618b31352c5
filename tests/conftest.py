import os

import pytest

from nightrate.models import forest
from nightrate.operators import (
    bootstrap,
    nearest,
    vectors,
)
from nightrate.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data path; ``TEST_TABLES`` selects a subdirectory of ``TEST_DATA_DIR``."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.001")
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower limits so a few hundred rows span tasks and a dozen nodes exceed ``CROWN_NODES``."""
    monkeypatch.setattr(forest, "SUBTREE_DRAWS", 70)
    monkeypatch.setattr(forest, "BUNDLE_DRAWS", 100)
    monkeypatch.setattr(forest, "CROWN_NODES", 10)
    monkeypatch.setattr(forest, "OPEN_NODES", 3)
    monkeypatch.setattr(vectors, "FAN_IN", 3)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(bootstrap, "BLOCK_ROWS", 64)
    monkeypatch.setattr(vectors, "FAN_IN", 5)
