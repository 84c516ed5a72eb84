import os
import uuid
from pathlib import Path

import pytest

from tallyworks.session import build_session
from tests.datasets import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Deliberately use a non-UTC session time zone: results must not depend on it.
    return build_session(
        "tallyworks-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def battered_data(sample_data, tmp_path_factory) -> str:
    return write_dirty_copy(sample_data, tmp_path_factory.mktemp("battered"))


@pytest.fixture(scope="session", params=["sample_data", "battered_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
