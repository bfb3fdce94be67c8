import os

import pytest
from hypothesis import HealthCheck, settings

from idmend.session import LOCAL_JVM_OPTIONS, build_session
from tests import snapshots
from tests.helpers import SALTED_JOIN_SETTINGS, session_settings

# The suite runs thousands of tiny jobs, all too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = [*LOCAL_JVM_OPTIONS, "-XX:TieredStopAtLevel=1"]

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "idmend-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The DST transition on 2024-03-10 exposes any timestamp converted through the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def salted(spark):
    with session_settings(spark, SALTED_JOIN_SETTINGS):
        yield


@pytest.fixture
def uncoalesced(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def sample_export_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample exports sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return sample_export_path("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return snapshots.write(
        tmp_path_factory.mktemp("hostile"),
        snapshots.generate_adversarial_tables(seed=7),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return snapshots.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def large_dir():
    return sample_export_path("sf0.1")
