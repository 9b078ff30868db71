import os
from dataclasses import dataclass

import pytest

from setwarden.session import build_local_session
from setwarden.sources.tables import SCHEMAS
from tests import awkward, helpers


@dataclass(frozen=True)
class SourceDataset:
    """A source directory and its tables, loaded as lists of dicts."""

    folder: str
    tables: dict

    def __repr__(self):
        return f"Source({self.folder})"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Disable checksum files: the tests write thousands of tiny files, so checksums double the cost.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = build_local_session(4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_data_paths(spark):
    with helpers.settings(spark, helpers.LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample():
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return SourceDataset(source_dir, helpers.read_source(source_dir))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    tables = awkward.tables()
    return SourceDataset(
        helpers.write_source(tmp_path_factory.mktemp("odd"), tables), tables
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    tables = {name: [] for name in SCHEMAS}
    return SourceDataset(
        helpers.write_source(tmp_path_factory.mktemp("empty"), tables), tables
    )
