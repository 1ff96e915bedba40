import os
from pathlib import Path

import pytest

from tallyward.operators import components, grid, joins, name_join, reconciliation
from tallyward.session import build_session
from tallyward.sources.tables import SCHEMAS
from tests import awkward
from tests.support import read_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "Asia/Jayapura",
    }
    session = build_session("tallyward tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, samples, tmp_path_factory) -> str:
    """Write the smallest sample tables plus edge-case rows, and return their directory."""
    edge_cases = awkward.make_tables()
    tables = {
        name: read_rows(samples / "sf0.001", name) + edge_cases.get(name, [])
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="class")
def tiny_limits():
    """Lower the size thresholds so small inputs exercise the code paths for very large groups."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(grid, "PAGE_ROWS", 4)
        patch.setattr(name_join, "QUIET_BLOCK_ROWS", 25)
        patch.setattr(name_join, "TILED_BLOCK_KEYS", 0)
        patch.setattr(name_join, "COMMON_NAME_BILLS", 1)
        patch.setattr(joins, "LOOKUP_LANE_ROWS", 2)
        patch.setattr(joins, "PAIR_LANE_ROWS", 3)
        patch.setattr(reconciliation, "TILE_ROWS", 5)
        patch.setattr(components, "TASK_EDGES", 60)
        yield
