import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from foresift.operators.joins import BROADCAST_LIMIT_SETTING
from foresift.session import start_session
from foresift.sources.storage import CHECKPOINT_DIR_KEY
from foresift.sources.tables import SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # A UTC offset that is not a whole hour exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        # Any join that degenerates into a cartesian product fails its test.
        "spark.sql.crossJoin.enabled": "false",
        # AQE would otherwise coalesce every small shuffle into one partition and hide cross-partition bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = start_session("foresift-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def nothing_fits_broadcast(spark) -> Iterator[None]:
    """Disable broadcasting so that every size check takes the large-table code path."""
    conf_keys = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in conf_keys:
        spark.conf.set(key, "-1")
    yield
    for key in conf_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def odd(spark, tiny, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))
