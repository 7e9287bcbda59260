"""Shared test fixtures: a Spark session and an edge-case input dataset."""

import pytest

from tests import odd_world
from tests.support import start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_world.write(tmp_path_factory.mktemp("odd"))
