import os
import tempfile

import pytest

from stagecast.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        "stagecast-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        scratch = tempfile.mkdtemp(prefix="stagecast-tests-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture
def scratch_dir():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="stagecast-case-")
