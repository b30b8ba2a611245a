"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import folders


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={base_dir}")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "8")
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Data folder with the generated sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data folder with small tables containing a high proportion of edge-case values."""
    return folders.write_data_folder(
        tmp_path_factory.mktemp("odd"), folders.odd_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data folder with one saved model and all other tables empty."""
    models = folders.odd_tables()["saved_models"][:1]
    return folders.write_data_folder(
        tmp_path_factory.mktemp("empty"), {"saved_models": models}
    )


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def explained_writes(spark, monkeypatch):
    """Print the query plan on every DataFrame write, since downstream plans show only a scan of the written table."""
    dataframe_class = type(spark.range(0))
    original_write = dataframe_class.write.fget
    monkeypatch.setattr(
        dataframe_class,
        "write",
        property(lambda df: df.explain() or original_write(df)),
    )
