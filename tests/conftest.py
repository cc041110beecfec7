import pytest

from orebook.runtime import session_settings
from tests.support.session import get_dataset_dir, list_dataset_names, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session", params=list_dataset_names())
def data_dir(request):
    return get_dataset_dir(request.param)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast joins and partition coalescing to exercise large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
