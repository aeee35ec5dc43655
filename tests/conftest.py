import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from revloom.plans.warehouse import Warehouse
from revloom.session import local_session
from tests import awkward

# Every example runs Spark jobs, so property-based tests use a few deterministic examples and no deadline.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a time zone far from UTC to catch code that assumes a UTC session."""
    session = local_session(partitions=8, memory="6g")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def inputs(tmp_path_factory) -> dict[str, str]:
    """Return input directories for sample data at three scale factors, edge-case data, and empty tables."""
    samples = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{name: str(samples / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": awkward.write(
            tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
        ),
        "empty": awkward.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
