import os
import sys
import tempfile
from pathlib import Path

import pytest

from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ridelake-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-ckpt-"))
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def tables_small() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def tables_medium() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    odd = data_dir() / "odd"
    if not odd.exists():
        pytest.skip("no odd-rows tables")
    return str(odd)
