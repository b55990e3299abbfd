import os

import pytest

from roadpulse.session import build_session
from roadpulse.sources import storage
from tests.dirty_network import write_dirty_network
from tests.tables import (
    SINGLE_ROAD_NODE,
    SAVED_MODELS,
    HISTORY_PROBE_MODELS,
    Producer,
    write_tables,
)

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session with a deliberately non-UTC time zone, since results must not depend on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # With tiny inputs, query planning and startup dominate the runtime. These settings reduce both.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[3]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def dirty_data(tmp_path_factory) -> str:
    return write_dirty_network(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), saved_models=SAVED_MODELS)


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path / "work")


@pytest.fixture
def data(tmp_path) -> str:
    """A data directory with one road node, the history probe models and empty topics for `producer` to write to."""
    return write_tables(
        tmp_path / "data",
        road_nodes=SINGLE_ROAD_NODE,
        saved_models=HISTORY_PROBE_MODELS,
    )


@pytest.fixture
def producer(data) -> Producer:
    return Producer(data)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame passed to `storage.write`."""
    plans, original_write = [], storage.write

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(df, *args, **kwargs)

    monkeypatch.setattr(storage, "write", capture_plan_and_write)
    return plans
