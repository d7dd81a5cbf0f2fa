import os
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from hireloom import runtime
from tests import made_up, stand_ins
from tests.support import force_hot_key_splitting, write_table

cloudpickle.register_pickle_by_value(stand_ins)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with task retries and a non-UTC time zone, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Seoul")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("made_up")
    for name, rows in made_up.tables().items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture
def split_small_groups():
    with force_hot_key_splitting():
        yield


@pytest.fixture
def journal(tmp_path) -> stand_ins.EventLog:
    return stand_ins.EventLog(tmp_path / "journal.jsonl")


@pytest.fixture
def service(tmp_path, journal) -> stand_ins.FakeModelService:
    return stand_ins.FakeModelService(journal, tmp_path / "outage")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def scratch(tmp_path_factory, monkeypatch) -> Path:
    """Return a scratch directory for intermediate tables, isolated from other tests and applications."""
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(shared_dir))
    return shared_dir / "hireloom"


@pytest.fixture(params=["sf0.01", "made up"])
def folder(request, data_root, made_up_dir) -> str:
    """Parametrize over the sample dataset and the synthetic one, forcing hot key splitting for the latter."""
    if request.param == "made up":
        request.getfixturevalue("split_small_groups")
        return made_up_dir
    return str(data_root / request.param)
