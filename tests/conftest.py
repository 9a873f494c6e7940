import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from ratings_engine.session import local_session


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratings-engine-test-"))
    yield session


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = data_root() / "odd"
    if not odd.exists():
        pytest.skip("no odd-row tables next to the scale folders")
    return str(odd)
