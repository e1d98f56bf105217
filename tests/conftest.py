import os
from pathlib import Path

import pytest

from tests.awkward_market import EdgeCaseMarketGenerator
from tests.support import write_parquet_file
from tickbars.plans import slices
from tickbars.schemas import TABLE_SCHEMAS
from tickbars.session import build_session, session_setting
from tickbars.workspace import SHARED_DIR_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tickbars-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # The suite runs thousands of small jobs, which benefit from a larger codegen cache.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Skip checkpoint safeguards that take longer than a small micro-batch on local disk.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
            SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
            # A half-hour offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Sample every row so that even tiny inputs are partitioned into many slices.
            slices.SAMPLE_FRACTION_SETTING: "1.0",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return EdgeCaseMarketGenerator(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(output_dir / f"{name}.parquet", [], schema)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def market_dir(request) -> str:
    """Parametrize a test over the recorded and edge-case market datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def few_cuts(monkeypatch):
    """Lower the limits so that a small table needs more slice boundaries than a plan can hold."""
    monkeypatch.setattr(slices, "_ROWS_PER_SLICE", 100)
    monkeypatch.setattr(slices, "_SAMPLE_SIZES", (64, 64))
