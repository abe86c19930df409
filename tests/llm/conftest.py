"""Fixtures for the corpus operators."""

import re
from unittest import mock

import pytest

from matchform.llm import staging
from tests.helpers import get_physical_plan


@pytest.fixture
def staged_plans():
    """Capture the physical plans of tables staged during a test, and fail on any Cartesian or nested loop join."""
    plans, original_write = [], staging._written

    def capture_plan(df, folder):
        plans.append(get_physical_plan(df))
        return original_write(df, folder)

    with mock.patch.object(staging, "_written", capture_plan):
        yield plans
    assert not re.search("Cartesian|NestedLoop", "".join(plans))


@pytest.fixture
def only_built_ins(staged_plans):
    """Fail the test if any staged table required Python execution on the executors."""
    yield
    assert staged_plans and not re.search("Python|Pandas|Arrow", "".join(staged_plans))
