import os

import pytest

from starloom.jobs.warehouse import Warehouse
from starloom.sources.folder import FolderSource
from tests.support.sessions import (
    LARGE_DATA_CONF,
    NO_COALESCE_CONF,
    create_local_session,
    settings,
)
from tests.support.shops import generate_messy_source_data, write_source_data


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic retail dataset with about 3,000 order lines."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the path to a retail dataset large enough to evaluate estimates and models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_source_data(
        tmp_path_factory.mktemp("messy"), generate_messy_source_data()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_source_data(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def landing(tmp_path):
    """Return the landing directory where tests write source data."""
    return tmp_path / "landing"


@pytest.fixture
def source(spark, landing):
    return FolderSource(spark, landing)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF | NO_COALESCE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
