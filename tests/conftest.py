import os
from pathlib import Path

import pytest

from tallymill.scratch import clear_scratch
from tallymill.session import build_session
from tests.awkward import EDGE_CASE_ROWS
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark():
    # On tiny tables, runtime is dominated by zeroing large memory pages and JIT-compiling code that runs once.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    settings = {
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallymill tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_ROWS)
