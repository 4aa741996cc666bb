import os
import uuid
from pathlib import Path

import pytest

from tests.brute_force import ReferenceTables, load_reference_tables
from tests.sample import SampleDataset
from topicloom.limits import BROADCAST_ROWS, CELL_ROWS
from topicloom.plans.inputs import InputCatalog
from topicloom.session import build_session
from topicloom.sources.tables import FolderTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            # Allow two attempts per task so tests can inject a task failure and verify recovery.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty("derby.system.home", str(scratch_dir))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as they would at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def nothing_fits(configure):
    """Force the query plans used for tables too large to broadcast."""
    configure(BROADCAST_ROWS.key, 0)
    configure(CELL_ROWS.key, 20)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_plan(request):
    if request.param == "shuffle":
        request.getfixturevalue("nothing_fits")


@pytest.fixture(params=["folder", "database"])
def new_table(request, spark, tmp_path, database):
    if request.param == "database":
        return database
    return lambda: FolderTable(spark, str(tmp_path / uuid.uuid4().hex))


@pytest.fixture(scope="session")
def generated() -> str:
    """Return the directory containing the medium-sized generated tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample(tmp_path_factory) -> SampleDataset:
    return SampleDataset(tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def inputs(spark, sample) -> InputCatalog:
    return InputCatalog(spark, sample.folder)


@pytest.fixture(params=["sample", "generated"])
def folder(request, sample, generated) -> str:
    """Parametrize a test over the sample and generated input directories."""
    return sample.folder if request.param == "sample" else generated


@pytest.fixture
def tables(folder) -> ReferenceTables:
    return load_reference_tables(folder)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
