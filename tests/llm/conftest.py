import pytest

from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def without_broadcasts(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield
