import os
from pathlib import Path

import pytest

from padron.operators.joins import BROADCAST_BYTES
from padron.session import CHECKPOINT_DIR_KEY, TASK_ROWS_KEY, build_session
from padron.sources.tables import SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.side_by_side import run_module_concurrently
from tests.support import write_tables

# The tests run hundreds of tiny query plans, which do not benefit from the JVM's optimising compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if pyfuncitem.get_closest_marker("side_by_side"):
        run_module_concurrently(pyfuncitem, pyfuncitem.funcargs["own_request"])
        return True
    return None


@pytest.fixture(autouse=True)
def own_request(request):
    return request


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def as_if_huge(spark):
    """Return a factory for sessions that force large-table code paths: no broadcast joins, and groups split across tasks.

    The sessions use a non-UTC time zone, since no job should assume UTC.
    """

    def create_session(task_rows):
        session = spark.newSession()
        session.conf.set(TASK_ROWS_KEY, task_rows)
        session.conf.set(BROADCAST_BYTES, -1)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        session.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
        return session

    return create_session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write edge-case tables with malformed cells, gaps, duplicates, and data skewed towards one source."""
    return write_tables(
        tmp_path_factory.mktemp("awkward") / "tables [a] 50%", **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))
