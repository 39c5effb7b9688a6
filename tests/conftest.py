import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def build_session(*args, **kwargs):
    from fieldcredit.session import build_session as build

    return build(*args, **kwargs)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fieldcredit-tests-")
    session = build_session("local[4]", 8, "fieldcredit-tests",
                            extra={"spark.checkpoint.dir": scratch + "/checkpoints"})
    yield session
    session.stop()
