import os
import tempfile

import pytest

from gmpflow.session import local_session


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR (which holds sf0.001, sf0.01, sf0.1 and odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="gmpflow-test-ckpt-")
    s = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=ckpt)
    yield s
    s.stop()
