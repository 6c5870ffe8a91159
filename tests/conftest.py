import os

import pytest

from shortlist.runtime import build_session
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shortlist tests",
        {
            # Four cores, with one retry per failed task.
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            # Results must not depend on the session time zone, so the tests use one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(generate_edge_case_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def board_dir() -> str:
    """Path to a job board dataset of 800 users with enough behavioural signal to train on."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_board_dir() -> str:
    """Path to a dataset with ten times the users of `board_dir`, enough to evaluate a model on held-out users."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
