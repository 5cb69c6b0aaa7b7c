import os

import pytest

from reelkin.session import start_session
from reelkin.sources.workspace import Workspace
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    """A local Spark session that retries a failed task once, to mimic cluster behaviour."""
    session = start_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs, so favour fast JIT compilation over optimized machine code.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of generated input tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of edge-case input tables with nulls, duplicates, ties and skewed keys."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_input_tables(folder)
    return str(folder)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "outputs"))
