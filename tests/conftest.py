import os

import pytest

from reelyard.plans.workspace import Workspace
from reelyard.schemas import TABLES
from reelyard.session import build_session
from reelyard.sources.genre_rules import GenreRules
from tests.awkward_tables import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, settings, write_tables

# Disable the C2 JIT compiler: the tests run many jobs that are too short to amortize its compilation cost.
_JVM_OPTIONS = "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "reelyard-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLES}
    )


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Return the sample or edge-case data directory. Edge-case runs also apply the `as_on_a_cluster` config."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def workspace(tmp_path):
    return Workspace(str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def rules():
    return GenreRules.default()
