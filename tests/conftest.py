import tempfile

import pytest
from pyspark.sql import SparkSession

from meterflow.config import configure

@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("meterflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="meterflow-test-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's own files."""
    return tempfile.mkdtemp(prefix="meterflow-case-")
