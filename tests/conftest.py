import os
from contextlib import chdir

import pytest

from wryscope.session import build_session
from wryscope.sources.store import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("_JAVA_OPTIONS", "-Xmx6g -XX:ReservedCodeCacheSize=512m")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the repository so that, as on a cluster, executors cannot import the package.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at several scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))
