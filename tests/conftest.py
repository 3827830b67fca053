import os
import tempfile

import pytest

from shelfwise.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session("shelfwise-tests", checkpoint_dir=os.path.join(scratch, "checkpoints"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
