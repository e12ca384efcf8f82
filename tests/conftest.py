import os

import pytest

from taxhash.session import build_session, work_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="taxhash-tests", shuffle_partitions=8,
                      extra={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    work_dir(s)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
