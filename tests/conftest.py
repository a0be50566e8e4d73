import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetloom.session import BLOCK_MESSAGES, BLOCK_MILLIS, build_session
from tests.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A local session with two attempts per task and a tiny block size, so that even short series span many blocks."""
    session = build_session(
        "fleetloom-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            BLOCK_MILLIS.key: "330",
            BLOCK_MESSAGES.key: "17",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_tables(tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory containing the fleet tables with dirty rows added."""
    return write_dirty_tables(
        tmp_path_factory.mktemp("fleet"),
        str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")),
    )
