import os
import tempfile

import pytest

from grossnet.session import local_session


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="grossnet-tests")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="grossnet-test-ckpt-"))
    session.conf.set("grossnet.output.dir", tempfile.mkdtemp(prefix="grossnet-test-out-"))
    yield session


@pytest.fixture()
def fresh_output(spark):
    """Point persisted job output at a new empty folder for one test."""
    old = spark.conf.get("grossnet.output.dir")
    spark.conf.set("grossnet.output.dir", tempfile.mkdtemp(prefix="grossnet-test-out-"))
    yield
    spark.conf.set("grossnet.output.dir", old)
