import os

import pytest

from goalline.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    s = build_session("goalline-tests", master="local[8]",
                      conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)
