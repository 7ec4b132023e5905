import os
from pathlib import Path

import pytest

from flowguard.session import build_session, session_settings
from tests import awkward
from tests.support import NO_BROADCASTS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # This time zone has a DST gap at 02:00-03:00 on 2025-03-09, which must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry a failed task once to mimic task retries on a cluster.
    return build_session("flowguard-tests", "local[*,2]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def stored_steps(spark):
    """Return a callable that lists the intermediate tables currently in the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return lambda: set(checkpoint_dir.glob("flowguard/*/step-*"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins for the duration of a test."""
    with session_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test with and without automatic broadcast joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
