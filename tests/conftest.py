import os
import tempfile

import pytest

from twinlake.session import builder
from twinlake.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    # Tests run without a cluster, so they name their own checkpoint folder.
    b = builder("local[4]", shuffle_partitions=8).config("spark.driver.memory", "4g")
    s = b.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="twinlake-test-")).getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def tables(spark, tmp_path):
    """Write small hand-made tables as ``<name>.parquet`` and return their folder."""

    def make(**rows_by_table):
        d = str(tmp_path / "data")
        for name, rows in rows_by_table.items():
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{d}/{name}.parquet")
        return d

    return make
