import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
# Python workers (the feed data source runs there) import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from footfall.session import local_session

    # A fresh folder per run, so that no test passes on what an earlier run stored.
    yield local_session("*", shuffle_partitions=8, app_name="footfall-tests",
                        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="footfall-tests-")})


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="footfall-test-")
