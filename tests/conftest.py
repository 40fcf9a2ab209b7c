import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from panelrisk.session import build_session
from tests import made_up_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure) -> None:
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame a test writes, checkpoints, collects or counts."""
    captured_plans = []
    df_class = type(spark.range(0))

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df, *args, **kwargs):
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    for name in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    return captured_plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder with the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return made_up_tables.generate_dirty_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables, files=3)


@pytest.fixture(scope="session")
def planted_rows() -> list[dict]:
    return made_up_tables.generate_training_rows_with_signal()


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory, planted_rows) -> str:
    return write_tables(
        tmp_path_factory.mktemp("planted"), {"training_rows": planted_rows}
    )
