import os

import pytest

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.feeds import StreamHarness
from tests.limits import disable_broadcasts, lower_skew_thresholds
from weirline.session import build_session
from weirline.streaming.replay import MIN_BATCHES

# Test inputs are too small to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "weirline-tests",
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={root}",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(root / "scratch"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            # Results must not depend on the session time zone, so the tests use an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_blocks(monkeypatch):
    lower_skew_thresholds(monkeypatch)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, monkeypatch):
    """Run a test with the default plan, then with the shuffle plan for large, skewed tables."""
    if request.param == "shuffled":
        lower_skew_thresholds(monkeypatch)
        disable_broadcasts(monkeypatch)


@pytest.fixture
def three_batches(spark):
    """Replay streams in three micro-batches, stopping and restarting the job between them."""
    spark.conf.set(MIN_BATCHES, "3")
    yield
    spark.conf.unset(MIN_BATCHES)


@pytest.fixture
def feed_of(spark, tmp_path):
    return lambda schema: StreamHarness(spark, tmp_path, schema)
