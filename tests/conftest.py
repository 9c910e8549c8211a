"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory of measurement datasets."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tiedmix.session import create_local_session
from tiedmix.sources.workspace import CHECKPOINT_DIR_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with four cores and up to two attempts per task."""
    settings = {"spark.sql.warehouse.dir": tmp_path_factory.mktemp("tables")}
    session = create_local_session("4,2", "4g", settings)
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def _data_set_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _data_sets_for_jobs() -> list[str]:
    """Return the dataset names in ``TEST_DATA_SETS``, or else the most demanding one available."""
    has_odd_dataset = "TEST_DATA_DIR" in os.environ and os.path.isdir(
        _data_set_path("odd")
    )
    return os.environ.get(
        "TEST_DATA_SETS", "odd" if has_odd_dataset else "sf0.01"
    ).split(",")


@pytest.fixture(scope="session", params=_data_sets_for_jobs())
def data_dir(request, tmp_path_factory) -> str:
    """Copy a dataset, splitting each table into three part files to mimic large inputs."""
    copy_dir = tmp_path_factory.mktemp("data")
    for path in Path(_data_set_path(request.param)).glob("*.parquet"):
        table = pq.read_table(path)
        (copy_dir / path.name).mkdir()
        for part, (start, stop) in enumerate(
            pairwise(len(table) * n // 3 for n in range(4))
        ):
            pq.write_table(
                table[start:stop], copy_dir / path.name / f"part-{part}.parquet"
            )
    return str(copy_dir)


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_set_path("sf0.01")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path)
