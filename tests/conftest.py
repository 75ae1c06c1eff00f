import tempfile

import pytest

from sample_catalog.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(checkpoint_dir=tempfile.mkdtemp(prefix="catalog-ckpt-"))
    yield session
