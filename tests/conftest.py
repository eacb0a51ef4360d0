import os
from pathlib import Path

import pytest

from storemetrics.session import build_session
from tests.shops import edge_case_shop_tables, small_shop_tables, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs shuffle like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_shop():
    """Return the path to a dataset of about 80,000 views with realistic weekly seasonality, outages and skew."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_shop():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def small_shop(spark, tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("small"), **small_shop_tables())


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("odd"), **edge_case_shop_tables())


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_shop(spark, tmp_path_factory):
    """Return a factory that writes the small shop dataset with the given tables overridden."""
    return lambda **tables: write_shop(
        tmp_path_factory.mktemp("shop"), **small_shop_tables() | tables
    )


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")
