import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from festival_data import data_root


@pytest.fixture(scope="session")
def spark():
    from marquee.session import build_session
    s = build_session("local[*]", 8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """The small copy of the tables with nulls, repeated rows and keys: beside
    the scale folders, or next to the folder that holds them."""
    inside = os.path.join(data_root(), "odd")
    return inside if os.path.isdir(inside) else os.path.join(
        os.path.dirname(data_root().rstrip("/")), "odd")
