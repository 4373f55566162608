import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from panelcast.session import build_session

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]", app_name="panelcast-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": folder, "spark.driver.memory": "6g",
               "spark.sql.shuffle.partitions": "8"})
    os.environ.setdefault("PYTHONPATH", ROOT)
    yield session
    session.stop()
