import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from support import make_spark


@pytest.fixture(scope="session")
def spark():
    session = make_spark()
    yield session
    session.stop()
